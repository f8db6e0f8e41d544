"""Synthetic credentials and non-secret values for training the secret tagger on formats missing from a corpus.

All values are randomly generated from rules. None is a real key, address or number.
"""

import uuid
from collections.abc import Sequence
from datetime import UTC, datetime
from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

# Alphabets commonly used to encode random bytes.
BASE_62 = ascii_letters + digits
ALPHABETS = (
    BASE_62,
    BASE_62 + "+/",
    BASE_62 + "-_",
    ascii_uppercase + digits,
    ascii_lowercase + digits,
)

# Config keys for secret and non-secret values.
SECRET_NAMES = (
    "access_key",
    "auth",
    "credential",
    "key",
    "pass",
    "private_key",
    "pwd",
    "session",
    "signature",
)
NON_SECRET_NAMES = (
    "date",
    "email",
    "host",
    "id",
    "name",
    "path",
    "port",
    "timeout",
    "user",
    "version",
)

# Templates for values in config files, commands and prose, followed by credential-only templates.
CONTEXT_TEMPLATES = (
    "{name}={}",
    '{name} = "{}"',
    "{name}: {}",
    "{name}: '{}'",
    '"{name}": "{}",',
    "--{name} {}",
    "{}",
    "{}.",
)
SECRET_CONTEXT_TEMPLATES = (
    "Authorization: Bearer {}",
    "Authorization: Basic {}",
    "https://{name}:{}@host.example/",
)


class Example(NamedTuple):
    before: str
    value: str
    after: str


def _random_string(rng: Random, alphabet: str, min_length: int, max_length: int) -> str:
    return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))


def _random_credential(rng: Random) -> str:
    """Generate a random credential: plain, padded, issuer-prefixed, or dot-separated like a signed token."""
    alphabet = rng.choice(ALPHABETS)
    parts = [_random_string(rng, alphabet, 16, 48) for _ in range(3)]
    prefix = _random_string(rng, ascii_lowercase, 2, 5) + rng.choice("_-")
    return rng.choice(
        [
            parts[0],
            parts[0] + _random_string(rng, "=", 0, 2),
            prefix + parts[0],
            ".".join(parts),
        ]
    )


def _random_non_secret(rng: Random) -> str:
    """Generate a random email or IP address, number, timestamp, version, URL, identifier or word."""
    first, second, third = (
        _random_string(rng, ascii_lowercase, 2, 9) for _ in range(3)
    )
    numbers = [_random_string(rng, digits, 1, 3) for _ in range(4)]
    timestamp = datetime.fromtimestamp(rng.getrandbits(31), UTC)
    value = rng.choice(
        [
            f"{first}.{numbers[0]}@{second}{numbers[1]}.example",
            ".".join(numbers),
            _random_string(rng, digits, 1, 24),
            "+{} ({}) {}-{}".format(*numbers),
            f"{timestamp:%Y-%m-%dT%H:%M:%SZ}",
            first + rng.choice(["", "-", "_"]) + ".".join(numbers[:3]),
            f"https://{first}.example/{second}/{third}{numbers[0]}",
            str(uuid.UUID(int=rng.getrandbits(128), version=4)),
            first + second.title() + rng.choice(["", numbers[0]]) + third.title(),
            rng.choice(["", "-", "_"]).join([first, second, third]),
            first,
        ]
    )
    return value.upper() if rng.random() < 0.15 else value


def generate_examples(
    passages: Sequence[str], count: int, is_secret: bool
) -> list[Example]:
    """Generate credentials or non-secret values, each embedded in a random passage or in synthetic config entries."""
    rng = Random(is_secret)

    def generate_config_entry() -> str:
        return rng.choice(CONTEXT_TEMPLATES).format(
            _random_non_secret(rng), name=rng.choice(NON_SECRET_NAMES)
        )

    def generate_example() -> Example:
        name = rng.choice(
            SECRET_NAMES
            + (_random_string(rng, ascii_lowercase, 3, 9),) * 3
            + NON_SECRET_NAMES * (not is_secret)
        )
        prefix, suffix = (
            rng.choice(CONTEXT_TEMPLATES + SECRET_CONTEXT_TEMPLATES * is_secret)
            .format("{}", name=name)
            .split("{}")
        )
        in_prose = passages and rng.random() < 0.8
        context = (
            rng.choice(passages).split()
            if in_prose
            else [generate_config_entry() for _ in range(rng.randrange(8))]
        )
        position = rng.randint(0, len(context))
        value = _random_credential(rng) if is_secret else _random_non_secret(rng)
        return Example(
            " ".join([*context[:position], prefix]),
            value,
            " ".join([suffix, *context[position:]]),
        )

    return [generate_example() for _ in range(count)]
