"""Synthetic labelled findings for bootstrapping the secret scanner until manually reviewed findings are available.

Values are randomly generated in the formats of credentials and common false positives. None is a real secret.
"""

import string
import uuid
from collections.abc import Callable, Iterator
from random import Random

from pyspark.sql import DataFrame, SparkSession

from reportflow.llm.expressions import create_literal_df

FINDING_SCHEMA = (
    "path string, before string, value string, after string, is_secret boolean"
)

_ALPHANUMERIC = string.ascii_letters + string.digits
_SYLLABLES = (
    "ba",
    "cor",
    "den",
    "el",
    "fi",
    "gran",
    "ing",
    "lo",
    "men",
    "on",
    "per",
    "sta",
    "ter",
    "tion",
    "ver",
)
_CODE_WORDS = (
    "user",
    "client",
    "config",
    "service",
    "request",
    "data",
    "file",
    "image",
    "server",
    "value",
    "default",
)
_PLACEHOLDER_WORDS = (
    "your",
    "example",
    "sample",
    "dummy",
    "insert",
    "replace",
    "placeholder",
    "changeme",
    "test",
)
_KEY_NAMES = (
    "token",
    "api_key",
    "API_KEY",
    "secret",
    "client_secret",
    "access_token",
    "authToken",
    "SECRET_KEY",
)
_PASSWORD_NAMES = ("password", "DB_PASSWORD", "passwd", "pwd")
_DIGEST_NAMES = (
    "commit",
    "sha256",
    "sha1",
    "md5",
    "checksum",
    "etag",
    "hash",
    "request_id",
    "uuid",
    "public_key",
)
_ASSIGNMENTS = (
    ('{} = "', '"'),
    ("{}=", ""),
    ('"{}": "', '",'),
    ("{}: ", ""),
    ("{} = '", "'"),
    ("{} = ", ""),
)
_LIVE_PATHS = (
    "",
    "crawl",
    "forum/thread",
    "src/app.py",
    ".env",
    "config/production.yml",
    "deploy/settings.json",
)
_SAMPLE_PATHS = (
    "tests/test_login.py",
    "docs/setup.md",
    "examples/client.js",
    "fixtures/users.json",
)


def generate_synthetic_findings(
    spark: SparkSession, n_per_scenario: int = 120
) -> DataFrame:
    """Deterministically generate ``n_per_scenario`` findings for each secret and false-positive scenario."""
    return create_literal_df(
        spark, _FindingGenerator(0).findings(n_per_scenario), FINDING_SCHEMA
    )


class _FindingGenerator(Random):
    def findings(self, n_per_scenario: int) -> Iterator[dict]:
        all_paths = _LIVE_PATHS + _SAMPLE_PATHS
        key_context, password_context, digest_context = map(
            self._assigned_to, (_KEY_NAMES, _PASSWORD_NAMES, _DIGEST_NAMES)
        )
        credential_context = self._assigned_to(_KEY_NAMES + _PASSWORD_NAMES)
        # Each scenario is (value generator, context generator, file paths, is_secret).
        scenarios = [
            (self._provider_token, key_context, all_paths, True),
            (self._provider_token, self._bare, all_paths, True),
            (self._random_key, key_context, all_paths, True),
            (self._hex, key_context, all_paths, True),
            (self._short_hex, credential_context, all_paths, True),
            (self._uuid, key_context, all_paths, True),
            (self._random_key, self._mentioned, all_paths, True),
            (self._password, password_context, _LIVE_PATHS, True),
            (self._password, self._in_url, _LIVE_PATHS, True),
            (self._password, password_context, _SAMPLE_PATHS, False),
            (self._random_key, digest_context, all_paths, False),
            (self._random_key, self._bare, all_paths, False),
            (self._uuid, digest_context, all_paths, False),
            (self._uuid, self._bare, all_paths, False),
            (self._placeholder, key_context, all_paths, False),
            (self._placeholder, self._in_url, all_paths, False),
            (self._placeholder, self._bare, all_paths, False),
            (self._identifier, key_context, all_paths, False),
            (self._identifier, self._bare, all_paths, False),
            (self._word, credential_context, all_paths, False),
        ]
        for generate_value, generate_context, paths, is_secret in (
            scenarios * n_per_scenario
        ):
            before, after = generate_context()
            yield {
                "path": self.choice(paths),
                "before": f"{self._prose()} {before}",
                "value": generate_value(),
                "after": f"{after} {self._prose()}",
                "is_secret": is_secret,
            }

    def _assigned_to(self, names: tuple[str, ...]) -> Callable[[], tuple[str, str]]:
        def generate_context() -> tuple[str, str]:
            before, after = self.choice(_ASSIGNMENTS)
            return before.format(self.choice(names)), after

        return generate_context

    def _bare(self) -> tuple[str, str]:
        return self.choice([("", ""), ('"', '"'), ("(", ")")])

    def _mentioned(self) -> tuple[str, str]:
        return (
            self.choice(
                [
                    "Authorization: Bearer ",
                    "my api key is ",
                    "the secret was ",
                    "use the token ",
                ]
            ),
            "",
        )

    def _in_url(self) -> tuple[str, str]:
        return (
            f"{self.choice(['postgres', 'https', 'redis'])}://{self._word()}:",
            "@db.example.com",
        )

    def _characters(self, alphabet: str, length: int) -> str:
        return "".join(self.choices(alphabet, k=length))

    def _word(self) -> str:
        return "".join(self.choices(_SYLLABLES, k=self.randint(2, 5)))

    def _prose(self) -> str:
        return " ".join(self._word() for _ in range(self.randint(0, 4)))

    def _hex(self) -> str:
        digits = self._characters("0123456789abcdef", self.choice([24, 32, 40, 64]))
        return digits.upper() if self.random() < 0.2 else digits

    def _short_hex(self) -> str:
        """Generate a short hex secret from a subset of digits, as real ones can have few distinct digits by chance."""
        return self._characters(
            "".join(self.sample("0123456789abcdef", self.randint(7, 16))),
            self.randint(10, 24),
        )

    def _uuid(self) -> str:
        return str(uuid.UUID(int=self.getrandbits(128), version=4))

    def _random_key(self) -> str:
        alphabet = _ALPHANUMERIC + self.choice(["", "+/", "-_"])
        return (
            self._hex()
            if self.random() < 0.4
            else self._characters(alphabet, self.randint(20, 64))
        )

    def _provider_token(self) -> str:
        def make_body(length: int) -> str:
            return self._characters(_ALPHANUMERIC, length)

        return self.choice(
            [
                "AKIA" + self._characters(string.ascii_uppercase + "234567", 16),
                self.choice(
                    ["ghp_", "glpat-", "sk_live_", "sk-", "AIza", "hf_", "npm_"]
                )
                + make_body(self.randint(20, 48)),
                f"xoxb-{self._characters(string.digits, 12)}-{make_body(24)}",
                f"eyJ{make_body(33)}.eyJ{make_body(60)}.{make_body(43)}",
                "\n".join(
                    [
                        "-----BEGIN PRIVATE KEY-----",
                        *map(make_body, [64] * 4),
                        "-----END PRIVATE KEY-----",
                    ]
                ),
            ]
        )

    def _password(self) -> str:
        word_password = f"{self._word().title()}{self.randint(1, 9999)}{self.choice(['', '!', '#', '$'])}"
        return self.choice(
            [
                word_password,
                self._characters(_ALPHANUMERIC + "!#%*", self.randint(8, 19)),
            ]
        )

    def _placeholder(self) -> str:
        words = [
            self.choice(_PLACEHOLDER_WORDS),
            self.choice(_KEY_NAMES + _PASSWORD_NAMES),
        ]
        name = self.choice("_-").join(words + self.choice([[], ["here"], ["123"]]))
        filler = self.choice(["", "", "ghp_", "sk-", "AKIA"]) + self.choice(
            "xX*0"
        ) * self.randint(8, 40)
        return self.choice(
            [name, name.upper(), f"<{name}>", f"${{{name.upper()}}}", filler, filler]
        )

    def _identifier(self) -> str:
        words = [
            self.choice([self.choice(_CODE_WORDS), self._word()])
            for _ in range(self.randint(2, 5))
        ]
        numbered = self.choice("_-/").join(
            [*words, self.choice(["v2", "2024", "01", "utf8"])]
        )
        return self.choice(
            [
                numbered,
                numbered,
                ".".join(words) + "(",
                "_".join(words),
                "".join(map(str.title, words)),
            ]
        )
