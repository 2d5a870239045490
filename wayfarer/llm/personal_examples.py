"""Made-up sentences with personal data in many notations, and with other numbers that resemble it.

They teach the trees of ``personal_data`` which spans to redact. Nobody's data is in them: names, hosts and
digits are drawn at random.
"""

from __future__ import annotations

import random

WORDS = {
    "en": "the report was sent after lunch and nobody had time to read all of it before we left for town".split(),
    "de": "der Bericht kam nach dem Essen und niemand hatte Zeit ihn zu lesen bevor wir in die Stadt fuhren".split(),
    "fr": "le rapport est venu apres le repas et personne ne pouvait le lire avant notre depart en ville".split(),
    "es": "el informe vino tras la comida y nadie pudo leerlo antes de que nos fuimos a la ciudad".split(),
}
LEADS = {
    "email": ["write to", "mail", "e-mail:", "contact", "schreib an", "courriel", "correo"],
    "phone": ["call", "tel.", "phone:", "mobile", "fax", "Telefon", "appelez le", "llame al"],
    "card": ["card", "paid with", "account", "Karte", "Konto", "carte", "tarjeta"],
    "ip": ["from", "host", "server", "login from"],
}
OTHER_LEADS = ["version", "about", "ISBN", "order no.", "invoice", "on", "in", "page", "total", "part no.", "since", "pi is"]


def _digits(draw: random.Random, n: int) -> str:
    return str(draw.randint(1, 9)) + "".join(str(draw.randint(0, 9)) for _ in range(n - 1))


def _name(draw: random.Random) -> str:
    return "".join(draw.choice("abdeiklmnorstu") for _ in range(draw.randint(3, 8)))


def _email(draw: random.Random) -> str:
    user, host, end = _name(draw) + draw.choice(["", "." + _name(draw), _digits(draw, 2)]), _name(draw), draw.choice(["com", "org", "net", "de", "fr"])
    at = draw.choice([" (at) ", "(at)", "[at]", " [at] ", " at ", " @ ", "@ "])
    dot = " dot " if at == " at " else draw.choice([".", "(dot)", "[dot]", " . ", " [dot] ", " dot "])
    return user + at + host + dot + end


def _phone(draw: random.Random) -> str:
    d = lambda n: _digits(draw, n)
    return draw.choice([
        f"({d(3)}) {d(3)}-{d(4)}", f"{d(3)}-{d(3)}-{d(4)}", f"{d(3)} {d(3)} {d(4)}", f"{d(3)}.{d(3)}.{d(4)}", f"0{d(3)} {d(7)}",
        f"0{d(2)}/{d(7)}", f"0{d(4)}-{d(6)}", f"00 {d(2)} {d(2)} {d(4)} {d(4)}", f"+{d(1)} ({d(3)}) {d(3)}-{d(4)}", f"+{d(2)} {d(3)} {d(7)}",
        f"0{draw.randint(1, 9)} " + " ".join(d(2) for _ in range(4)),
    ])


def _card(draw: random.Random) -> str:
    """Most of these fail the check digit: a mistyped card number is still one to hide."""
    first = str(draw.randint(3, 6))
    groups = [first + _digits(draw, 3)] + [_digits(draw, 4) for _ in range(3)]
    return draw.choice(["", "", " ", "-", ".", "  "]).join(groups)


def _ip(draw: random.Random) -> str:
    return ":".join(f"{draw.randint(0, 65535):x}" for _ in range(8)) if draw.random() < 0.5 else f"{draw.randint(4096, 65535):x}::{draw.randint(1, 65535):x}:{draw.randint(1, 255):x}"


def _other(draw: random.Random) -> str:
    """Numbers and phrases that are not personal."""
    d = lambda n: _digits(draw, n)
    day, month, year = draw.randint(1, 28), draw.randint(1, 12), draw.randint(1900, 2060)
    clock = f"{draw.randint(0, 23):02}:{draw.randint(0, 59):02}:{draw.randint(0, 59):02}"
    return draw.choice([
        f"{year}-{month:02}-{day:02}", f"{day:02}/{month:02}/{year}", f"{day:02}.{month:02}.{year}", f"{year}-{month:02}-{day:02} {clock}", clock,
        f"{year}{month:02}{day:02}{clock.replace(':', '')}", f"{year}-{year + 5}", f"{d(1)} {d(3)} {d(3)}", f"{d(2)} {d(3)} {d(3)}",
        f"{d(1)}.{d(3)}.{d(3)}", f"3.{d(12)}", f"0.{d(9)}", f"{d(1)}.{d(2)}.{d(4)}", f"978-{d(1)}-{d(2)}-{d(6)}-{d(1)}", f"978{d(10)}", d(8), d(9),
        f"17{d(8)}", f"{d(6)}-{d(2)}", f"{d(4)}/{d(4)}", " ".join(d(draw.randint(1, 3)) for _ in range(draw.randint(4, 9))),
        " ".join(f"{d(1)}.{d(2)}" for _ in range(draw.randint(3, 6))), f"{d(7)} km", f"{d(3)} at {_name(draw)} dot {_name(draw)} {_name(draw)}",
        f"{_name(draw)} @ {_name(draw)}. {_name(draw).title()}", f"{_name(draw)} at {_name(draw)}. {_name(draw).title()}", f"{_name(draw)}::{_name(draw)}::{d(2)}", f"{d(1)}:{d(1)}:{d(2)}",
    ])


def laid_out_sentences(n: int, seed: int = 11) -> list[tuple[str, list[int], list[int]]]:
    """``n`` texts with the first and last position (exclusive) of each personal span in them."""
    draw = random.Random(seed)
    makers = {"email": _email, "phone": _phone, "card": _card, "ip": _ip}
    out = []
    for _ in range(n):
        words = WORDS[draw.choice(list(WORDS))]
        text, starts, ends = " ".join(draw.sample(words, draw.randint(1, 6))), [], []
        for _ in range(draw.randint(1, 3)):
            kind = draw.choice(list(makers)) if draw.random() < 0.5 else None
            if draw.random() < 0.4:
                text += " " + draw.choice(LEADS[kind] if kind else OTHER_LEADS)
            text += " "
            if kind:
                starts.append(len(text))
            text += makers[kind](draw) if kind else _other(draw)
            if kind:
                ends.append(len(text))
            if draw.random() < 0.8:
                text += draw.choice(["", ",", ".", "!", ";"]) + " " + " ".join(draw.sample(words, draw.randint(1, 4)))
        out.append((text, starts, ends))
    return out
