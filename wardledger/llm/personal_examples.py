"""Synthetic labelled sentences for bootstrapping the PII model when no annotated data is available.

All names and numbers are randomly generated from the templates below.
"""

import random
import string
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from wardledger.llm.personal_formats import IMPERSONAL_CUES, PERSONAL_CUES, UNITS
from wardledger.session import create_local_dataframe

# Template placeholders: # is a digit, N a digit from 2 to 9, X a hex digit, U an uppercase letter and W a word. ? is a
# valid check digit and ! an invalid one. Templates are pipe-separated.

# Formats that are PII even without a preceding cue word.
_UNAMBIGUOUS_TEMPLATES = {
    "email": "W [at] W [dot] com|W.W(at)W.org|W at W dot net|W dot W at W dot com|W @ W.com|W{at}W.de",
    "ip": "2XXX:XXX:XXXX::XXXX:XXX|2XXX:XXXX:XXXX:XXXX:XXXX:XXXX:XXXX:XXXX|2XXX:XXX::X|fe80::XXXX:XXXX",
    "card": "N##############?|N### #### #### ###?|N###-####-####-###?|N###.####.####.###?|3### ###### ####?",
    "phone": (
        "(###) ###-####|N##-###-####|N##.###.####|1-N##-###-####|+1 (###) ###-####|+N# ### #######|0N# #### ####"
        "|0N ## ## ## ##|0N##/#######|(0N#) #######|00N# ### #######|0N### ######"
    ),
    "ssn": "###-##-####",
    "iban": "DE?? #### #### #### #### ##|GB?? UUUU #### #### #### ##|FR??#######################",
}
# Formats that are PII only after a personal cue word.
_AMBIGUOUS_TEMPLATES = {
    "phone": "N#########|N##-####|N## ### ####|N## ## ## ##|0N#########",
    "ssn": "#########|### ## ####",
}
# Formats that are never PII: dates, times, amounts, ISBNs, part numbers, hashes, and invalid check digits.
_NEGATIVE_TEMPLATES = {
    None: (
        "20##-0#-1#|1#.0#.20##|0#/2#/19##|19##-20##|20##-0#-2# 1#:3#|1#:2#:3#|0#:4#:1#|(19##-19##)"
        "|N ### ###|N#.###.###|N## ### ###|#.#######|####.####|$#######|N# ## ## ## ##|# # # # # # # #"
        "|978-#-###-#####-#|978##########|1#########|########|N##############!|#### #### #### ###!"
        "|UU##-####-####|UU##UUUU########|UU## #### #### #### ####|UU-#######|W/########/W|##.#.####.###"
        "|XXXXXX#########aXXXXXXXXXXXXXXXXXXXXXXXX|XXc########fXXXXXX|XXXXXXXX-####-####-XXXX-XXXXXXXXXXXX"
        "|N##.N##.3##.4##|W at W.W @|W at W.com @"
    )
}
# Numbers that may directly follow a card or phone number, making the span boundary ambiguous.
_ADJACENT_TEMPLATES = (" 1#.##.1##.##", " N##########")


def generate_synthetic_examples(
    spark: SparkSession, num_examples: int = 3000, seed: int = 0
) -> DataFrame:
    """Generate sentences (``text``) labelled with their PII ``spans``. About half are hard negatives."""
    schema = "text STRING, spans ARRAY<STRUCT<kind: STRING, start: INT, end: INT>>"
    return create_local_dataframe(
        spark, _generate_sentences(num_examples, random.Random(seed)), schema
    )


def _generate_sentences(
    num_examples: int, rng: random.Random
) -> Iterator[tuple[str, list[tuple[str, int, int]]]]:
    unambiguous, ambiguous, negative = (
        [
            (kind, template)
            for kind, templates in templates_by_kind.items()
            for template in templates.split("|")
        ]
        for templates_by_kind in (
            _UNAMBIGUOUS_TEMPLATES,
            _AMBIGUOUS_TEMPLATES,
            _NEGATIVE_TEMPLATES,
        )
    )
    for templates in rng.choices(
        [unambiguous, ambiguous, negative], [4, 2, 4], k=num_examples
    ):
        kind, template = rng.choice(templates)
        (cues,) = rng.choices([PERSONAL_CUES, IMPERSONAL_CUES, None], [3, 2, 4])
        if (cues is IMPERSONAL_CUES and kind in _AMBIGUOUS_TEMPLATES) or (
            cues is None and templates is ambiguous
        ):
            kind = None
        prefix = _fill_template(
            rng.choice(["", "W ", "W W, W ", "W W. ", "W W W W\n"]), rng
        )
        if cues:
            prefix += rng.choice([str.lower, str.title])(rng.choice(cues)) + rng.choice(
                [" ", ": ", " no. ", " is "]
            )
        suffix = _fill_template(
            rng.choice(["", ".", " W W", ", W W W", ".\nW", " W #"]), rng
        )
        if kind is None and rng.random() < 0.2:
            suffix = f" {rng.choice(UNITS)}{suffix}"
        elif (
            templates is unambiguous
            and (kind == "card" or template.endswith("###-####"))
            and rng.random() < 0.3
        ):
            suffix = _fill_template(rng.choice(_ADJACENT_TEMPLATES), rng) + suffix
        value = _with_check_digits(_fill_template(template, rng))
        yield prefix + value + suffix, (
            [(kind, len(prefix), len(prefix) + len(value))] if kind else []
        )


def _fill_template(template: str, rng: random.Random) -> str:
    alphabets = {
        "#": string.digits,
        "N": "23456789",
        "X": "0123456789abcdef",
        "U": string.ascii_uppercase,
    }

    def fill_placeholder(char: str) -> str:
        if char == "W":
            return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))
        return rng.choice(alphabets.get(char, char))

    return "".join(map(fill_placeholder, template))


def _with_check_digits(value: str) -> str:
    if "??" in value:
        rotated = value[4:].replace(" ", "") + value[:2] + "00"
        return value.replace(
            "??", f"{98 - int(''.join(str(int(char, 36)) for char in rotated)) % 97:02}"
        )
    digits = [int(char) for char in reversed(value) if char.isdigit()]
    luhn_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[::2]) + sum(
        digits[1::2]
    )
    return value.replace("?", str(-luhn_sum % 10)).replace(
        "!", str((5 - luhn_sum) % 10)
    )
