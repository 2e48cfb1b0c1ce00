"""Personal data in texts: email and IP addresses, card and phone numbers.

Strict patterns find what is written the usual way. A conditional random field over word shapes adds what the
patterns miss, such as phone numbers without a country code or addresses written with brackets. It is trained
from the small table of made-up lines below. Words without a digit or an ``@`` are never part of a span, so the
field is decoded over the runs of words between them.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.crf import Crf, train
from tessera.session import read_table

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
HINT = re.compile(r"[0-9@]")
HINTED_WORD = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*")

# Made-up lines. [kind:...] marks personal data; everything else is not.
EXAMPLES = """
call me on [phone:555-0142-778] after six
my number is [phone:(212) 555-0187] at home
ring [phone:212 555 0119] or write
office [phone:020 7946 0958] extension 12
phone [phone:(030) 5550 1234] weekdays
fax [phone:212-555-0123] or [phone:212-555-0124]
mobile [phone:0170-5550199] only
dial [phone:+1 (312) 555-0175] now
tel [phone:+44 20 7946 0321] please
reach us at [phone:(415)555-0136] today
write to [email:jo.doe@mail.example.org] soon
contact [email:ann_lee@example.com] or [email:bo@example.net]
send it to [email:<kim@example.org>] today
user [email:root@localhost] logged in
mail [email:info@shop.example.com] for help
ask [email:lee(at)@example] about it
server [ip:10.20.30.40] is down
from [ip:192.0.2.17] to [ip:198.51.100.4]
host [ip:203.0.113.9:8080] answered
card [card:4111 1111 1111 1111] expires
paid with [card:5500-0000-0000-0004] online
charge [card:3400 000000 00009] again
in 2019 there were 14 cases
the year 1984 and 1985 were dry
chapter 3 of 12 begins
about 1,200 people and 350 cars
it costs 19.99 or 24.50 today
pages 120-135 and 140-152 of volume 2
version 2.4.1 replaces 2.3.0
at 10:30 on 2021-05-17 we met
between 1914-1918 and 1939-1945
order 48213 has 3 items
a ratio of 3:2 or 16:9
token 9f86d081884c7d659a2f was revoked
id 3f2a-77b1 and key a94a8fe5ccb19ba6 are old
number 7715092834417730 in the list
code 0049381726350912 does not pay
row 12 34 56 78 of the table
scores 88 92 75 60 and 100
he ran 5.2 km in 24 minutes
follow @newsroom and @weather there
meet @ noon near gate 7
room 101 on floor 2 is free
section 4.2.1.3 of the manual
released 12.05.2020 and 01.06.2021
sizes 10x20 and 30x40 cm
the 1st and 22nd of May
isbn 978-3-16-148410-0 is out
"""


def passes_luhn(digits: str) -> bool:
    """The checksum of payment card numbers."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def is_valid(kind: str, text: str) -> bool:
    """Whether the numbers of an address, card or phone number can be real; an email address always passes."""
    if kind == "ip":
        return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in re.findall("[0-9]+", text)[:4])
    digits = "".join(re.findall("[0-9]", text))
    if kind == "card":
        return 13 <= len(digits) <= 19 and passes_luhn(digits)
    return kind != "phone" or 9 <= len(digits) <= 15


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) found by the strict patterns, by kind and start."""
    found, after = [], 0
    for at in re.finditer("@", text):
        start = at.start()
        while start > after and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at.end())
        if start < at.start() and domain:
            after = domain.end()
            found.append(("email", start, after))
    for kind, pattern in (("ip", IP), ("card", CARD), ("phone", PHONE)):
        found += [(kind, *m.span()) for m in pattern.finditer(text) if is_valid(kind, m[0])]
    return found


def word_runs(text: str) -> Iterator[list[tuple[int, int]]]:
    """Runs of neighbouring words that hold a digit or an ``@``, as (start, end) of each word."""
    run: list[tuple[int, int]] = []
    for m in HINTED_WORD.finditer(text):
        if run and text[run[-1][1] : m.start()].strip():
            yield run
            run = []
        run.append(m.span())
    if run:
        yield run


def shape_features(word: str) -> list[str]:
    """What the field sees of a word: its shape, in full and with runs shortened, and its number of digits."""
    shape = re.sub(r"[^\W\d_]", "x", re.sub(r"\d", "d", word.strip(".,;!?\"'")))
    digits = shape.count("d")
    short = re.sub(r"(.)\1+", r"\1", shape)
    marks = "".join(sorted(set(shape) - {"x", "d"}))
    return [f"shape={shape}", f"short={short}", f"marks={marks}", f"digits={min(digits, 12)}", f"letters={'x' in shape}"]


def _labelled(lines: Sequence[str]) -> tuple[list, list]:
    """Feature sequences and their labels from lines with [kind:...] marks."""
    sequences, tags = [], []
    for line in lines:
        text, marked = "", []
        for part in re.split(r"(\[(?:email|ip|card|phone):[^\]]*\])", line):
            if part.startswith("[") and part.endswith("]"):
                kind, _, part = part[1:-1].partition(":")
                marked.append((kind, len(text), len(text) + len(part)))
            text += part
        for run in word_runs(text):
            kinds = [next(((k, s) for k, s, e in marked if s <= a < e), None) for a, _ in run]
            sequences.append([shape_features(text[a:b]) for a, b in run])
            tags.append(["O" if k is None else f"{'B' if a == k[1] else 'I'}-{k[0]}" for k, (a, _) in zip(kinds, run)])
    return sequences, tags


@cache
def shape_model(examples: str = EXAMPLES) -> Crf:
    """The field trained from a table of marked lines."""
    labels = ("O", *(f"{part}-{kind}" for kind in KINDS for part in "BI"))
    return train(*_labelled(examples.strip().splitlines()), labels)


def model_spans(texts: Sequence[str], model: Crf) -> list[list[tuple[str, int, int]]]:
    """(kind, start, end) that the field finds in each text, without outer punctuation."""
    runs = [(i, run) for i, text in enumerate(texts) for run in word_runs(text)]
    found: list[list[tuple[str, int, int]]] = [[] for _ in texts]
    for (i, run), tags in zip(runs, model.decode([[shape_features(texts[i][a:b]) for a, b in run] for i, run in runs])):
        spans: list[list] = []
        before = "O"
        for (start, end), tag in zip(run, tags):
            if tag != "O" and tag[0] == "I" and before[2:] == tag[2:]:
                spans[-1][2] = end
            elif tag != "O":
                spans.append([tag[2:], start, end])
            before = tag
        for kind, start, end in spans:
            inner = texts[i][start:end]
            start += len(inner) - len(inner.lstrip(".,;!?\"'<["))
            end -= len(inner) - len(inner.rstrip(".,;!?\"'>]"))
            if start < end:
                found[i].append((kind, start, end))
    return found


def find_spans(texts: Sequence[str | None], model: Crf) -> list[tuple[list, list]]:
    """For each text the pattern spans, and all spans: those and the field's valid ones that do not overlap them."""
    hinted = [i for i, t in enumerate(texts) if t and HINT.search(t)]
    result: list[tuple[list, list]] = [([], []) for _ in texts]
    for i, more in zip(hinted, model_spans([texts[i] for i in hinted], model)):
        base = pattern_spans(texts[i])
        more = [x for x in more if is_valid(x[0], texts[i][x[1] : x[2]]) and all(x[2] <= b[1] or b[2] <= x[1] for b in base)]
        result[i] = base, sorted(base + more, key=lambda s: (KINDS.index(s[0]), s[1]))
    return result


def _written(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def personal_data_report(text: Column) -> Column:
    """struct(n_email, n_ip, n_card, n_phone, base_sha256, spans) of a text column."""
    model = shape_model()
    fields = [(f"n_{k}", pa.int64()) for k in KINDS] + [("base_sha256", pa.string()), ("spans", pa.string())]

    @F.arrow_udf("n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string")
    def report(texts: pa.Array) -> pa.Array:
        rows = []
        for start in range(0, len(texts), 256):
            for base, spans in find_spans(texts[start : start + 256].to_pylist(), model):
                row = {f"n_{kind}": sum(s[0] == kind for s in base) for kind in KINDS}
                digest = hashlib.sha256(_written(base).encode()).hexdigest()
                rows.append(row | {"base_sha256": digest, "spans": _written(spans)})
        return pa.array(rows, pa.struct(fields))

    return report(text)


def mask_text(text: Column) -> Column:
    """The text with every span replaced by its kind, such as ``[email]``; null stays null."""
    model = shape_model()

    @F.arrow_udf("string")
    def masked(texts: pa.Array) -> pa.Array:
        result = []
        for start in range(0, len(texts), 256):
            some = texts[start : start + 256].to_pylist()
            for value, (_, spans) in zip(some, find_spans(some, model)):
                parts, at = [], 0
                for kind, first, last in sorted(spans, key=lambda s: (s[1], -s[2])):
                    if last > at:
                        parts += [value[at:first], f"[{kind}]"] if first >= at else []
                        at = last
                result.append(value if value is None or not at else "".join([*parts, value[at:]]))
        return pa.array(result, pa.string())

    return masked(text)


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_email, n_ip, n_card, n_phone, base_sha256, spans) for every row of ``docs``.

    The counts and the hash cover what the patterns find; ``spans`` lists everything as kind:start:end in code
    points, ordered by kind and start. Null and empty texts have none. Repeated keys stay separate rows. Other
    columns are ignored; an empty table gives an empty result.
    """
    return docs.select(key, personal_data_report(F.col(text)).alias("_found")).select(key, "_found.*")


def run_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the personal data in all ``documents``."""
    return find_personal_data(read_table(spark, tables_dir, "documents"))
