"""Generate synthetic sentences containing PII or hard negatives, for training without manual annotation.

In a format, ``#`` stands for a digit, ``%`` for a hexadecimal digit, ``^`` for an uppercase letter or digit, ``*`` for
any letter or digit, ``~`` for a word, and ``&`` for a number up to 255. ``?`` is a Luhn check digit, and ``!!`` stands
for the IBAN check digits.
"""

import json
import random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_NUMBER_PREFIXES = "order|order number|Order no.|invoice|serial number|tracking code|ref|SKU|item|ticket|part number"
_SECRET_PREFIXES = 'token = "|password=|api_key: |secret="'

# Each entry is (PII kind or None for negatives, formats, prefixes). Options are pipe-separated; a prefix may be empty.
TEMPLATES = (
    (
        "email",
        "~ [at] ~ [dot] com|~(at)~(dot)org|~.~ at ~ dot net|~ AT ~ DOT com",
        "||mail|write to",
    ),
    (
        "email",
        "~ @ ~.com|~[at]~.de|~é~@~.fr|~ü.##@~#.~.com|~.~@~.org",
        "||contact:|e-mail",
    ),
    (
        "ip",
        "&[.]&[.]&[.]&|&.&.&[.]&|&.&.&.&|2001:db8:%%%%::%%%|fe80::%%%%:%%%:%%%%:%%%%",
        "||IP|client|login from",
    ),
    (
        "ip",
        "%%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%|2###:%%%:%%:%::%",
        "||IP address|host:",
    ),
    ("card", "4##############?|5### #### #### ###?|4###-####-####-###?", "||card"),
    ("card", "37## ###### ####?|4###.####.####.###?", "||card"),
    (
        "card",
        "################|#### #### #### ####|####-####-####-####",
        "|||Visa|credit card number:|paid with",
    ),
    (
        "card",
        "###############|##############|###################",
        "card|Amex|debit card no.",
    ),
    (
        "phone",
        "(###) ###-####|###-###-####|###.###.####|+1 (###) ###-####|+## ### ### ####",
        "||call|Tel.|phone:",
    ),
    (
        "phone",
        "0## #### ####|0# ## ## ## ##|0###/######|0#### ######|(0##) #######",
        "|tél|Telefon|mobile|fax",
    ),
    (
        "phone",
        "##########|0##########|###-####|### ### ###|### ### ####",
        "call|call me on|Tel:|phone number|cell",
    ),
    ("ssn", "###-##-####", "||SSN|social security number"),
    ("ssn", "#########|### ## ####", "SSN|SSN:|social security no.|taxpayer id"),
    (
        "iban",
        "DE!! #### #### #### #### ##|GB!!^^^^##############|FR!! #### #### #### #### #### ###",
        "||IBAN|account",
    ),
    (
        "secret",
        f"{'%' * 40}|{'%' * 32}|{'%' * 18}|{'*' * 24}|~##|~#~!|{'*' * 10}",
        _SECRET_PREFIXES,
    ),
    (
        "secret",
        f"AKIA{'^' * 16}|ghp_{'*' * 36}|sk_live_{'*' * 24}|AIza{'*' * 35}",
        "||key|Bearer",
    ),
    (
        None,
        "################|#############|##########|#########|###-###-####|####-####-####-####",
        _NUMBER_PREFIXES,
    ),
    (
        None,
        "#########|##########|############|16###########|##############|##################",
        "||timestamp|total",
    ),
    (None, "978##########|978-#-###-#####-#|978-##-####-###-#", "|ISBN|ISBN:"),
    (
        None,
        "20##-0#-1#|1#.0#.20##|0#/1#/19##|19##-20##|19## 19## 20##|20##-0#-2# 1#|1#:3#:0#|0#:1#:2#",
        "||on|date",
    ),
    (
        None,
        "###.##|####.###|##-##|###-###|## ###|## ### ###|## ## ##|##/##|##.######|###-####|## ####",
        "||pages",
    ),
    (
        None,
        "#.#.###.9##|3##.&.&.4##|&.&.&.&.&|#.9##.###.###",
        "||version|release|section",
    ),
    (
        None,
        f"{'%' * 40}|{'%' * 32}|{'%' * 64}|~_~_~_#_~_~|~~~#~~",
        "||commit|sha|checksum:|md5 =",
    ),
    (
        None,
        "~ at ~.com|~ at ~.~|~ (at) ~.~ ~|AB## #### ####|XY##^^^^^^^^^^^^",
        "||see|available",
    ),
    (None, "~~|required|example|changed", "key: |token = |password: |the secret: "),
)


def generate_synthetic_examples(
    spark: SparkSession, count: int, seed: int = 0
) -> DataFrame:
    """Generate rows of ``text`` with the ``kind``, ``start`` and ``end`` of its PII span, or nulls if it has none."""
    rng = random.Random(seed)
    rows_json = json.dumps([_generate_example(rng) for _ in range(count)])
    parsed_rows = F.from_json(
        F.lit(rows_json), "array<struct<text:string,kind:string,start:int,end:int>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(parsed_rows))


def _generate_example(rng: random.Random) -> dict:
    kind, formats, prefixes = rng.choice(TEMPLATES)
    value = _fill_template(rng.choice(formats.split("|")), rng)
    prefix = rng.choice(prefixes.split("|"))
    before = (
        _fill_template("~ " * rng.randint(0, 6), rng)
        + prefix
        + ("" if prefix[-1:] in ' ="' else " ")
    )
    after = (
        '"' * prefix.endswith('"')
        + rng.choice(("", "", ".", ","))
        + _fill_template(" ~" * rng.randint(0, 3), rng)
    )
    span = (
        {"kind": kind, "start": len(before), "end": len(before + value)} if kind else {}
    )
    return {"text": before + value + after, **span}


def _fill_template(template: str, rng: random.Random) -> str:
    alphabets = {
        "#": digits,
        "%": digits + "abcdef",
        "^": ascii_uppercase + digits,
        "*": ascii_letters + digits,
    }

    def expand_placeholder(char: str) -> str:
        if char == "~":
            return "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 9)))
        return (
            str(rng.randint(0, 255))
            if char == "&"
            else rng.choice(alphabets.get(char, char))
        )

    text = "".join(map(expand_placeholder, template))
    if "?" in text:
        reversed_digits = [int(char) for char in reversed(text) if char in digits]
        total = sum(sum(divmod(2 * digit, 10)) for digit in reversed_digits[::2]) + sum(
            reversed_digits[1::2]
        )
        return text.replace("?", str(-total % 10))
    if "!!" in text:
        number = int(
            "".join(
                str(int(char, 36))
                for char in (text[4:] + text[:2] + "00").replace(" ", "")
            )
        )
        return text.replace("!!", f"{98 - number % 97:02d}")
    return text
