"""Synthetic training data: random credentials and hard negatives embedded in real text.

The regex rules can only label the formats they match. These examples cover the formats they miss.
"""

import random
import uuid
from collections.abc import Sequence
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from mortise.llm.secret_scan.patterns import Span

_ALPHANUMERIC = ascii_letters + digits
_URL_SAFE = _ALPHANUMERIC + "-_"
_BASE64 = _ALPHANUMERIC + "+/"
_HEX = digits + "abcdef"

# Token prefixes documented by service providers.
_SECRET_PREFIXES = (
    "ghp_ gho_ ghs_ glpat- hf_ npm_ sk- sk_live_ sk_test_ rk_live_".split()
)
# Config keys and variable names for credentials and for non-secret values.
_SECRET_NAMES = """password pwd pass passphrase secret token api_key api-key apikey auth credentials
    access_key secret_key private_key client_secret auth_token db_pass X-Api-Key""".split()
_NON_SECRET_NAMES = (
    """id name host port user path url mode version commit build ref uuid etag title
    timeout region level format request_id created_at""".split()
)
_QUOTED_TEMPLATES = (
    *(
        '{name}="{value}"',
        '{name} = "{value}"',
        "{name} = '{value}'",
        '{name}: "{value}"',
    ),
    *('"{name}": "{value}",', '{"{name}":"{value}"}', "{name} => '{value}',"),
)
_ASSIGNMENT_TEMPLATES = (
    *("{name}={value}", "{name} = {value}", "{name}: {value}", "export {name}={value}"),
    *(
        "{name} := {value}",
        "--{name} {value}",
        "the {name} is {value}",
        *_QUOTED_TEMPLATES,
    ),
)
_BARE_VALUE_TEMPLATES = (
    "{value}",
    "{value}",
    "{value},",
    "{value}.",
    '"{value}"',
    "({value})",
    "`{value}`",
)
_AUTH_HEADER_TEMPLATES = (
    "Authorization: Bearer {value}",
    "Authorization: Basic {value}",
    "Bearer {value}",
)
_NON_SECRET_VALUES = (
    "None null true false ${PASSWORD} $TOKEN <hidden> **** get_key() env.SECRET".split()
)
_PLAIN_WORDS = (
    """the a of to and in is for with your new old must be not reset expired required
    server client value table index file report account settings configuration documentation
    internationalization password token key secret pass basic""".split()
)


class ExampleGenerator:
    """Generates labelled examples, deterministically for a given seed and background texts."""

    def __init__(self, background_texts: Sequence[str], seed: int = 0):
        self._random = random.Random(seed)
        self._hosts = [words for words in map(str.split, background_texts) if words]

    def _string(self, alphabet: str, min_len: int, max_len: int | None = None) -> str:
        return "".join(
            self._random.choices(
                alphabet, k=self._random.randint(min_len, max_len or min_len)
            )
        )

    def _word(self) -> str:
        choose = self._random.choice
        return choose([choose(_PLAIN_WORDS), self._string(ascii_lowercase, 3, 9)])

    def _issued(self) -> str:
        """Generate an API key or token that is identifiable by its format alone."""
        rand_str = self._string
        choose = self._random.choice
        candidates = [
            choose(_SECRET_PREFIXES) + rand_str(_ALPHANUMERIC, 20, 48),
            f"{choose(['xoxb', 'xoxp'])}-{rand_str(digits, 10, 13)}-{rand_str(_ALPHANUMERIC, 24)}",
            "AIza" + rand_str(_URL_SAFE, 35),
            choose(["AKIA", "ASIA"]) + rand_str(ascii_uppercase + digits, 16),
            f"eyJ{rand_str(_URL_SAFE, 17, 33)}.eyJ{rand_str(_URL_SAFE, 20, 60)}.{rand_str(_URL_SAFE, 43)}",
            rand_str(_BASE64, 32, 64) + choose(["", "=", "=="]),
            rand_str(_ALPHANUMERIC, 24, 48),
        ]
        return choose(candidates)

    def _chosen(self) -> str:
        """Generate a password that is identifiable only from context."""
        rand_str = self._string
        candidates = [
            rand_str(_ALPHANUMERIC, 8, 20),
            rand_str(_ALPHANUMERIC, 2, 3)
            + rand_str(digits, 1)
            + rand_str(_ALPHANUMERIC, 2, 3),
            rand_str(_HEX, 12, 30),
            rand_str(_ALPHANUMERIC, 3, 8)
            + rand_str("!#$%&*@^_-", 1)
            + rand_str(_ALPHANUMERIC, 4, 9),
            self._word().title() + self._word() + rand_str(digits, 2, 4),
        ]
        return self._random.choice(candidates)

    def _phrase(self) -> str:
        return " ".join(self._word() for _ in range(self._random.randint(2, 6)))

    def _look_alike(self) -> str:
        rand_str = self._string
        word = self._word
        number = lambda: self._string(digits, 1, 3)
        candidates = [
            str(uuid.UUID(int=self._random.getrandbits(128), version=4)),
            f"{word()}.{number()}@{word()}{rand_str(digits, 0, 2)}.{word()}.com",
            f"+{number()} ({rand_str(digits, 3)}) {rand_str(digits, 3)}-{rand_str(digits, 4)}",
            ".".join(number() for _ in range(self._random.randint(2, 4))),
            f"20{rand_str(digits, 2)}-{rand_str(digits, 2)}-{rand_str(digits, 2)}T{rand_str(digits, 2)}:30:00Z",
            f"https://{word()}.{word()}.org/{word()}/{number()}?{word()}={word()}",
            f"/{word()}/{word()}{number()}/{word()}_{word()}.{rand_str(ascii_lowercase, 2, 3)}",
            word() + "".join(word().title() for _ in range(self._random.randint(1, 4))),
            "_".join(word().upper() for _ in range(self._random.randint(1, 3))),
            rand_str(ascii_uppercase, 2, 4)
            + word().title()
            + word().title()
            + rand_str(digits, 0, 2),
            rand_str(ascii_uppercase, 2, 3)
            + rand_str("-", 0, 1)
            + rand_str(digits, 2, 20),
            rand_str(self._random.choice([ascii_lowercase, ascii_uppercase]), 10, 40),
            rand_str(ascii_lowercase, 10, 40).title()
            + rand_str("!#$%&*.", 1) * self._random.randint(0, 3),
            rand_str("=-_+/.*#", 1) * self._random.randint(2, 60),
            rand_str("=-_+/.", 1).join(
                rand_str(_HEX, 1, 3) for _ in range(self._random.randint(3, 20))
            ),
            rand_str(digits, 1, 19),
            rand_str(_HEX, 6, 10),
            rand_str(_ALPHANUMERIC, 2, 7),
            " ".join([rand_str(ascii_letters, 2, 7)] * self._random.randint(1, 4)),
            word(),
        ]
        return self._random.choice(candidates)

    def _statement(self) -> tuple[str, str, bool]:
        """Return a template containing ``{value}``, its value, and whether that is a secret."""
        choose = self._random.choice

        def make_assignment(
            names: Sequence[str], templates: Sequence[str] = _ASSIGNMENT_TEMPLATES
        ) -> str:
            name = choose([str, str, str.upper])(choose(names))
            return choose(templates).replace("{name}", name)

        scheme = choose(["postgres", "https", "redis"])
        url_template = f"{scheme}://{self._word()}:{{value}}@{self._word()}"
        candidates = [
            (make_assignment(_SECRET_NAMES), self._chosen, True),
            (
                make_assignment(_SECRET_NAMES),
                choose([self._chosen, self._issued]),
                True,
            ),
            (
                choose(_BARE_VALUE_TEMPLATES + _AUTH_HEADER_TEMPLATES),
                self._issued,
                True,
            ),
            (choose([url_template, *_AUTH_HEADER_TEMPLATES[:1]]), self._chosen, True),
            (make_assignment(_SECRET_NAMES, _QUOTED_TEMPLATES), self._phrase, True),
            (
                make_assignment(_NON_SECRET_NAMES, _QUOTED_TEMPLATES),
                self._phrase,
                False,
            ),
            (make_assignment(_SECRET_NAMES), lambda: choose(_NON_SECRET_VALUES), False),
            (
                f"the {choose(_SECRET_NAMES)} {choose(['is ', ''])}{{value}}",
                self._word,
                False,
            ),
            *[(make_assignment(_NON_SECRET_NAMES), self._look_alike, False)] * 2,
            *[(choose(_BARE_VALUE_TEMPLATES), self._look_alike, False)] * 2,
        ]
        template, make_value, is_secret = choose(candidates)
        return template, make_value(), is_secret

    def _prose(self) -> str:
        if not self._hosts or self._random.random() < 0.2:
            return " ".join(
                self._random.choices(_PLAIN_WORDS, k=self._random.randint(0, 6))
            )
        words = self._random.choice(self._hosts)
        start = self._random.randrange(len(words))
        return " ".join(words[start : start + self._random.randint(0, 10)])

    def example(self) -> tuple[str, list[Span]]:
        """Return a statement embedded in prose, or a multiline config, with its secret spans."""
        is_config = self._random.random() < 0.3
        text = "" if is_config else self._prose() + " "
        spans = []
        for _ in range(3 if is_config else 1):
            template, value, is_secret = self._statement()
            prefix, _, suffix = template.partition("{value}")
            text += prefix
            if is_secret:
                spans.append(Span("made", len(text), len(text) + len(value)))
            text += value + suffix + ("\n" if is_config else " " + self._prose())
        return text, spans
