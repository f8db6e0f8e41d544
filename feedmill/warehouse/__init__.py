"""The star schema: four dimension tables, four fact tables, the dashboard and table maintenance."""
