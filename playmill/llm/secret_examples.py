"""Synthetic labelled findings to bootstrap the secret scanner before any real findings have been triaged.

Every value is randomly generated in a publicly documented format. None is a working credential.
"""

from __future__ import annotations

import random
import string
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from playmill.session import create_local_dataframe

_HEX = "0123456789abcdef"
_BASE62 = string.ascii_letters + string.digits
_BASE64 = _BASE62 + "+/"
_KEY_HEADING = "-----BEGIN PRIVATE KEY-----"

# Typical key names for credentials, and for harmless values with similarly high entropy.
_SECRET_NAMES = (
    "access_key",
    "access_token",
    "api_key",
    "apiKey",
    "auth_token",
    "Bearer",
    "client_secret",
    "credential",
    "passwd",
    "password",
    "private_key",
    "secret",
    "secret_key",
    "token",
)
_HARMLESS_NAMES = (
    "build",
    "checksum",
    "commit",
    "digest",
    "etag",
    "hash",
    "integrity",
    "md5",
    "request_id",
    "revision",
    "sha256",
    "trace",
    "uuid",
    "version",
)
_VENDOR_PREFIXES = (
    "AIza",
    "ghp_",
    "gho_",
    "glpat-",
    "hf_",
    "npm_",
    "sk-",
    "sk_live_",
    "xoxb-",
)
_PLACEHOLDERS = (
    "YOUR_API_KEY_HERE",
    "changeme",
    "insert-your-token-here",
    "replace_with_password",
    "<password>",
)

_ASSIGNMENTS = (
    ('{} = "', '"'),
    ("{} = '", "'"),
    ('"{}": "', '",'),
    ("{}=", ""),
    ("{}: ", ""),
    ("{} ", ""),
)
_NEUTRAL_PATHS = ("", "src/main.py", "web/page.html", "notes.txt", "lib/client.js")
_SECRET_PATHS = (
    ".env",
    "config/production.yml",
    "deploy/credentials.json",
    "settings.ini",
)
_HARMLESS_PATHS = (
    "docs/example.md",
    "package-lock.json",
    "CHANGELOG",
    "tests/fixtures.json",
)


class _FindingGenerator:
    def __init__(self, dictionary: Sequence[str], seed: int) -> None:
        self._random = random.Random(seed)
        self._dictionary = dictionary

    def _string(self, alphabet: str, *lengths: int) -> str:
        return "".join(self._random.choices(alphabet, k=self._random.choice(lengths)))

    def _words(self, min_count: int, max_count: int) -> list[str]:
        return self._random.choices(
            self._dictionary, k=self._random.randint(min_count, max_count)
        )

    def _random_value(self) -> str:
        formats = [
            (_HEX, 32, 40, 64),
            (_HEX, 32, 40, 64),
            (_BASE62, 20, 24, 32, 48),
            (_BASE64, 40, 44, 64),
        ]
        return self._string(*self._random.choice(formats))

    def _vendor_key(self) -> str:
        return self._random.choice(
            [
                self._random.choice(_VENDOR_PREFIXES)
                + self._string(_BASE62, 24, 35, 36, 48),
                self._random.choice(_VENDOR_PREFIXES)
                + self._string(_BASE62, 24, 35, 36, 48),
                "AKIA" + self._string(string.ascii_uppercase + "234567", 16),
                ".".join(
                    [
                        "eyJ" + self._string(_BASE62, 33),
                        "eyJ" + self._string(_BASE62, 60),
                        self._string(_BASE62, 43),
                    ]
                ),
            ]
        )

    def _long_word(self) -> str:
        syllables = [word[: self._random.randint(2, 5)] for word in self._words(10, 10)]
        return "".join(syllables)[: self._random.randint(16, 28)]

    def _identifier(self) -> str:
        words = self._words(3, 5)
        return self._random.choice(
            [
                *(separator.join(words) for separator in ("", "_", "-", "/")),
                "".join(map(str.title, words)),
            ]
        )

    def secret(self) -> tuple[str | None, str]:
        """Generate the optional name and the value of a synthetic credential."""
        name = self._random.choice(_SECRET_NAMES)
        password = self._string(_BASE62 + "!#$%&*?@", *range(10, 21))
        values = [
            self._random_value(),
            self._random_value(),
            self._vendor_key(),
            password,
        ]
        key_body = "\n".join(
            self._string(_BASE64, 64) for _ in range(self._random.randint(1, 12))
        )
        named_values = [(name, value) for value in values]
        return self._random.choice(
            [*named_values, (None, self._vendor_key())] * 3 + [(_KEY_HEADING, key_body)]
        )

    def look_alike(self) -> tuple[str | None, str]:
        """Generate the optional name and the value of a false positive for the candidate scan."""
        choice = self._random.choice
        placeholder = choice(
            [
                choice(_PLACEHOLDERS),
                self._string(choice("xX0*"), 16, 32, 40),
                self._identifier(),
            ]
        )
        return choice(
            [
                (choice(_HARMLESS_NAMES), self._random_value()),
                (choice(_SECRET_NAMES), placeholder),
                (
                    choice([None, *_HARMLESS_NAMES]),
                    str(uuid.UUID(int=self._random.getrandbits(128))),
                ),
                (choice([None, *self._words(1, 1)]), self._identifier()),
                (None, self._string(_HEX, 32, 40, 64)),
                ("data:image/png;base64,", self._string(_BASE64, 60, 200, 600)),
                (None, self._string(string.digits, 16, 18, 20)),
                (None, choice([str.lower, str.title, str.upper])(self._long_word())),
            ]
        )

    def finding(self, is_secret: bool) -> tuple[str, str, str, str, bool]:
        name, value = self.secret() if is_secret else self.look_alike()
        prefix, suffix = self._random.choice(_ASSIGNMENTS) if name else ("", "")
        texts = (
            value,
            " ".join([*self._words(0, 4), prefix.format(name)]),
            " ".join([suffix, *self._words(0, 4)]),
        )
        if self._random.random() < 0.15:
            texts = map(str.upper, texts)
        path = self._random.choice(
            _NEUTRAL_PATHS * 4 + (_SECRET_PATHS if is_secret else _HARMLESS_PATHS)
        )
        return *texts, path, is_secret


def generate_starter_findings(
    spark: SparkSession, dictionary: Sequence[str], count: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` findings in the training schema, half of them secrets, with dictionary words as context."""
    generator = _FindingGenerator(dictionary, seed)
    columns = zip(
        *(generator.finding(index % 2 == 0) for index in range(count)), strict=True
    )
    return create_local_dataframe(
        spark,
        **dict(
            zip(("value", "before", "after", "path", "is_secret"), columns, strict=True)
        ),
    )
