"""Find e-mail addresses, IP addresses, card numbers and phone numbers in texts.

Patterns find every well-formed case. A character tagger (bidirectional LSTM
with CRF transitions), trained from labelled spans, adds cases written in
another way, such as phone numbers without a country code. It reads texts in
overlapping windows; each character takes its tag from the window in which it
stands nearest to the middle, and spans are formed over the whole text.
"""

from __future__ import annotations

import functools
import hashlib
import random
import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiostat.llm.bilstm_crf import Tagger, character_codes
from regiostat.llm.common import map_texts, pieces, text_bytes

KINDS = ("email", "ip", "card", "phone")
WINDOW, STEP = 96, 48
WINDOWS_AT_ONCE = 1024

LOCAL_PART = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
MARK = re.compile(r"[0-9@]")
NOT_DIGITS = re.compile(r"[^0-9]")

# A number without gaps is a phone number or any other one; the words before it tell.
PHONE_CUES = ("call phone telephone tel tel. mobile cell dial ring fax sms text whatsapp reach contact Call Phone Tel Tel. Mobile "
              "Telefon Handy anrufen Anruf Rufnummer appelez téléphone portable llame llama teléfono móvil").split()
OTHER_CUES = ("order order invoice account id id ticket ref reference number serial isbn code item total customer "
              "value the was of in with about from Order Invoice ID ISBN Account "
              "Bestellung Rechnung Kunde Artikel Konto commande facture compte pedido factura cuenta").split()
CUE_LINKS = (" ", " ", " ", " ", " ", ": ", " me at ", " me on ", " us on ", " number ", " no. ", " now ", " is ")

Span = tuple[int, int, int]  # number of the kind, start, end


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(2 * d - 9 * (d > 4) for d in doubled)) % 10 == 0


def is_ip(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in text.split("."))


def is_card(digits: str) -> bool:
    return 16 <= len(digits) <= 19 and passes_luhn(digits)


def email_spans(text: str) -> Iterable[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        found = DOMAIN.match(text, at + 1) if start < at else None
        if found:
            done = found.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def pattern_spans(text: str) -> list[Span]:
    """Well-formed cases, leftmost first and without overlap within a kind."""
    if not MARK.search(text):
        return []
    spans = [(0, *s) for s in email_spans(text)]
    spans += [(1, *m.span()) for m in IP.finditer(text) if is_ip(m[0])]
    spans += [(2, *m.span()) for m in CARD.finditer(text) if is_card(NOT_DIGITS.sub("", m[0]))]
    return spans + [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= len(NOT_DIGITS.sub("", m[0])) <= 15]


def labelled_examples(n: int = 3000, seed: int = 3) -> list[tuple[str, list[Span]]]:
    """Texts with labelled spans, all invented: personal data in many notations, and numbers that are none."""
    rng = random.Random(seed)
    digits = lambda k: "".join(rng.choices("0123456789", k=k))
    word = lambda: "".join(rng.choices("aaeeeiioounstrlkmdhbcfgpvwyzjéçü", k=rng.randint(2, 9)))
    name = lambda: "".join(rng.choices("aeiounstrlkmdhbw", k=rng.randint(2, 9)))

    def card(sign: str) -> str:
        number = digits(15)
        number += next(d for d in "0123456789" if passes_luhn(number + d))
        return sign.join(number[i:i + 4] for i in range(0, 16, 4))

    byte = lambda: str(rng.randint(0, 255))
    make = {
        0: [lambda: f"{name()}{digits(2)}@{name()}.example.com", lambda: f"{name()}.{name()} @ {name()}.example.org",
            lambda: f"{name()}@ {name()}.example.net"],
        1: [lambda: ".".join(byte() for _ in range(4)), lambda: " . ".join(byte() for _ in range(4))],
        2: [lambda: card(""), lambda: card(" "), lambda: card("-"), lambda: card("."), lambda: card("/")],
        3: [lambda: f"+{digits(1)} ({digits(3)}) {digits(3)}-{digits(4)}", lambda: f"({digits(3)}) {digits(3)}-{digits(4)}",
            lambda: f"{digits(3)}-{digits(3)}-{digits(4)}", lambda: f"00{digits(2)} {digits(3)} {digits(6)}"],
        None: [lambda: f"{rng.randint(1900, 2030)}-{rng.randint(10, 12)}-{rng.randint(10, 28)}", lambda: digits(rng.randint(1, 7)),
               lambda: "%x" % rng.getrandbits(100), lambda: f"{digits(1)}.{digits(1)}", lambda: f"{digits(3)},{digits(3)}.{digits(2)}",
               lambda: f"version {digits(1)}.{digits(2)}.{digits(1)}", lambda: f"{digits(2)}:{digits(2)}", lambda: f"@{word()}"]}
    unbroken = lambda: rng.choice(["0", "0", digits(1)]) + digits(rng.randint(8, 11))
    examples = []
    for _ in range(n):
        text, spans = " ".join(word() for _ in range(rng.randint(0, 7))), []
        while len(text) < WINDOW:
            kind = rng.choice([0, 1, 2, 3, None, None])
            text += rng.choice([" ", " ", "\n", ": "])
            if rng.random() < {3: 0.4, None: 0.6}.get(kind, 0):
                cue = rng.choice(PHONE_CUES if kind == 3 else OTHER_CUES)
                text += (cue if kind == 3 or rng.random() < 0.6 else word()) + rng.choice(CUE_LINKS)
                held = unbroken() + (digits(5) if kind is None and rng.random() < 0.1 else "")
            else:
                held = rng.choice(make[kind])()
            if kind is not None:
                spans.append((kind, len(text), len(text) + len(held)))
            text += held + rng.choice(["", "", ".", ",", "!!"]) + " " + " ".join(word() for _ in range(rng.randint(1, 6)))
        examples.append((text[:WINDOW], spans))
    return examples


def train(examples: list[tuple[str, list[Span]]]) -> Tagger:
    """Fit a tagger to texts of at least WINDOW characters with their spans; tag 0 stands for none."""
    codes = np.stack([character_codes(text)[:WINDOW] for text, _ in examples], axis=1)
    gold = np.zeros_like(codes)
    for i, (_, spans) in enumerate(examples):
        for kind, start, end in spans:
            gold[start:end, i] = kind + 1
    return Tagger(len(KINDS) + 1).fit(codes, gold)


@functools.cache
def default_tagger() -> Tagger:
    return train(labelled_examples())


def plausible(kind: int, text: str) -> bool:
    """Whether a tagged span can be what its tag says; each kind holds a digit or an at sign."""
    digits = NOT_DIGITS.sub("", text)
    if kind == 0:
        name, _, site = text.partition("@")
        return bool(name.strip() and DOMAIN.fullmatch(site.strip()))
    if kind == 1:
        parts = re.split(r"\s*\.\s*", text)
        return len(parts) == 4 and all(p.isascii() and p.isdigit() for p in parts) and is_ip(".".join(parts))
    if re.search(r"[^0-9 ()./-]", text.removeprefix("+")):
        return False
    return is_card(digits) if kind == 2 else 9 <= len(digits) <= 15


def whole_number(text: str, start: int, end: int) -> tuple[int, int]:
    """The span with the digits that touch it."""
    while 0 < start < end and text[start].isdigit() and text[start - 1].isdigit():
        start -= 1
    while start < end < len(text) and text[end - 1].isdigit() and text[end].isdigit():
        end += 1
    return start, end


def tagged_spans(tagger: Tagger, texts: list[str]) -> list[list[Span]]:
    """Plausible spans that the tagger sees in each text.

    Windows without a digit or an at sign are not decoded: no plausible span
    could come of them.
    """
    windows, place = [], []
    for row, text in enumerate(texts):
        starts = sorted({STEP * k for m in MARK.finditer(text)
                         for k in range(max(0, (m.start() - WINDOW) // STEP + 1), m.start() // STEP + 1)})
        for start in starts:
            codes = character_codes(text[start:start + WINDOW])
            windows.append(np.pad(codes, (0, WINDOW - len(codes)), constant_values=32))
            place.append((row, start))
    tags: dict[int, np.ndarray] = {}
    edge = (WINDOW - STEP) // 2
    for at in range(0, len(windows), WINDOWS_AT_ONCE):
        decoded = tagger.decode(np.stack(windows[at:at + WINDOWS_AT_ONCE], axis=1)).T
        for (row, start), found in zip(place[at:at + WINDOWS_AT_ONCE], decoded):
            if row not in tags:
                tags[row] = np.zeros(len(texts[row]), np.int8)
            first = edge if start else 0
            last = edge + STEP if start + WINDOW < len(texts[row]) else WINDOW
            part = tags[row][start + first:start + last]
            part[:] = found[first:first + len(part)]
    spans: list[list[Span]] = [[] for _ in texts]
    for row, found in tags.items():
        edges = np.flatnonzero(np.diff(found, prepend=0, append=0))
        for start, end in zip(edges.tolist(), edges[1:].tolist()):
            if found[start]:
                kind = int(found[start]) - 1
                held = texts[row][start:end]
                start, end = start + len(held) - len(held.lstrip(" \n.,:!")), end - len(held) + len(held.rstrip(" \n.,:!"))
                if kind > 1:  # a number counts as a whole
                    start, end = whole_number(texts[row], start, end)
                if start < end and plausible(kind, texts[row][start:end]):
                    spans[row].append((kind, start, end))
    return spans


def find_spans(tagger: Tagger, texts: list[str]) -> list[tuple[list[Span], list[Span]]]:
    """For each text the spans found by pattern, and all spans: those and the tagger's that touch none of them."""
    base = [pattern_spans(t) for t in texts]
    marked = [i for i, t in enumerate(texts) if MARK.search(t)]
    added = dict(zip(marked, tagged_spans(tagger, [texts[i] for i in marked])))
    found = []
    for i, fixed in enumerate(base):
        new = [s for s in added.get(i, ()) if all(s[2] <= b[1] or s[1] >= b[2] for b in fixed)]
        found.append((fixed, sorted(fixed + new)))
    return found


def spans_text(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans)


def find_personal_data(docs: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """``doc_id``, the number of pattern spans of each kind, ``base_sha256`` of their list, and all ``spans``.

    Spans read ``kind:start:end`` in characters, the end exclusive, ordered by
    kind and start. NULL and empty texts have none; whole texts are read.
    Repeated rows are searched each, an empty table gives no rows, further
    columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger or default_tagger())

    def make():
        def apply(batch):
            found = find_spans(shared.value, [t.decode() for t in batch.column("text").to_pylist()])
            columns = {"doc_id": batch.column("doc_id")}
            for number, kind in enumerate(KINDS):
                columns[f"n_{kind}"] = pa.array([sum(s[0] == number for s in base) for base, _ in found], pa.int64())
            columns["base_sha256"] = pa.array([hashlib.sha256(spans_text(base).encode()).hexdigest() for base, _ in found], pa.string())
            columns["spans"] = pa.array([spans_text(spans) for _, spans in found], pa.string())
            return pa.record_batch(columns)
        return apply

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(docs.select("doc_id", text_bytes()), make,
                     f"doc_id {kind}, " + ", ".join(f"n_{k} long" for k in KINDS) + ", base_sha256 string, spans string")


def masked(text: str, spans: list[Span]) -> str:
    """The text with ``<kind>`` in place of each span; of overlapping spans the first one counts."""
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"<{KINDS[kind]}>"]
        at = max(at, end)
    return "".join(out) + text[at:]


def mask_personal_data(docs: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """All rows and columns of ``docs``, with personal data in ``text`` masked; NULL stays NULL."""
    shared = docs.sparkSession.sparkContext.broadcast(tagger or default_tagger())
    at = docs.columns.index("text")

    def mask(batches):
        for batch in pieces(batches, "text"):
            texts = batch.column(at).to_pylist()
            spans = find_spans(shared.value, [t or "" for t in texts])
            new = [None if t is None else masked(t, s) for t, (_, s) in zip(texts, spans)]
            yield batch.set_column(at, batch.schema.field(at), pa.array(new, batch.schema.field(at).type))

    return docs.mapInArrow(mask, docs.schema)
