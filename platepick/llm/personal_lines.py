"""Made-up lines with labelled personal data, and with numbers that only look like it.

They train and calibrate the span judge of :mod:`platepick.llm.personal_data`.
All names, numbers and addresses are random.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from random import Random

WORDS = "the of and to in that was with der die und von les des une que los las para con new old house market river report".split()

#: What may stand before data of a kind, or before some other number.
LEADS = {
    "email": ("mail me:", "contact", "write to", "you can reach us under", "correo:", "courriel", ""),
    "ip": ("server", "IP", "login from", "client address", "host", "adresse", ""),
    "card": ("card", "my credit card is", "paid with Visa", "Karte", "carte", "tarjeta", "debit card no."),
    "phone": ("call", "phone:", "tel.", "mobile", "fax", "ring me on", "WhatsApp", "Anruf:", "appelez", ""),
    "other": ("order", "ISBN", "version", "invoice no.", "serial", "a total of", "pages", "part", "ref.", "between the years", "at", "time", "MAC", ""),
}


def filled(random: Random, pattern: str) -> str:
    """``pattern`` with each ``#`` a digit, ``~`` a hexadecimal digit, and ``?`` a made-up name."""
    name = lambda: "".join(random.choice("bdfklmnprst") + random.choice("aeiou") for _ in range(random.randint(2, 4)))
    return "".join({"#": lambda: random.choice("0123456789"), "~": lambda: random.choice("0123456789abcdef"), "?": name}.get(c, lambda: c)()
                   for c in pattern)


def checked_card(random: Random, separator: str) -> str:
    """A card number that passes its check sum, in groups of four."""
    digits = filled(random, "4##############")
    total = sum(int(d) if i % 2 else 2 * int(d) - 9 * (int(d) > 4) for i, d in enumerate(digits))
    digits += str(-total % 10)
    return separator.join(digits[i:i + 4] for i in range(0, 16, 4))


def one_of(*patterns: str) -> Callable[[Random], str]:
    return lambda random: filled(random, random.choice(patterns))


MAKERS: dict[str, Callable[[Random], str]] = {
    "email": one_of("? (at) ?.com", "?.? [at] ? [dot] org", "? at ? dot net", "?##(at)?.de", "?@? dot com", "?{at}?.fr", "?.? at ? dot co dot uk"),
    "ip": one_of("~~~~:~~~~:~~~~:~~~~:~~~~:~~~~:~~~~:~~~~", "2001:db8::~~~~", "fe80::~~~~:~~~~:~~~~:~~~~", "2a02:~~~~:~~~~::~"),
    "card": lambda random: checked_card(random, random.choice("./")),
    "phone": one_of("(###) ###-####", "###-###-####", "###.###.####", "0## #### ####", "00## ### #######", "0###/#######", "0# ## ## ## ##"),
    "other": one_of("####-##-##", "##/##/####", "19##-20##", "###########", "################", "978-#-###-#####-#", "#### #### ####",
                    "##:##:##", "~~:~~:~~:~~:~~:~~", "####.##.##.##", "## ### ###", "# ### ###", "#######", "####-#######-##", "#### #### #### ####",
                    "? at ?.", "20## 20## 20##", "#.#.#-####.##", "0" + 15 * "#", 18 * "#"),
    # Written like a phone number; only the words before it tell.
    "named": one_of("###-###-####", "0###/#######"),
}


def labelled_lines(count: int = 6000, seed: int = 7) -> Iterator[tuple[str, list[tuple[int, int, str]]]]:
    """``count`` lines, half of them with one span of personal data: text and its (start, end, kind)."""
    random = Random(seed)
    kinds = [kind for kind in MAKERS if kind in LEADS and kind != "other"]
    for number in range(count):
        kind = random.choice(kinds if number % 2 else ("other", "other", "other", "named"))
        found = MAKERS[kind](random)
        leads = LEADS[kind] if kind in LEADS else [lead for lead in LEADS["other"] if lead]
        before = " ".join([*random.choices(WORDS, k=random.randint(0, 6)), *random.choice(leads).split(), ""])
        text = before + found + random.choice((" ", ". ", ", ", "\n")) + " ".join(random.choices(WORDS, k=random.randint(0, 6)))
        yield text, [(len(before), len(before) + len(found), kind)] if number % 2 else []
