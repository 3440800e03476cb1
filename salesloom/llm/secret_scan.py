"""Find passwords, keys and tokens in texts.

Known formats are found by pattern.  Character models of random strings and
of ordinary words and identifiers judge every other long token: it is a
secret if its log-likelihood ratio is high enough.  A random string is either
like the values found by pattern, which train a Markov model, or drawn evenly
from the kinds of characters it has.  The remaining tokens, and names as
programs and paths write them, train the Markov model of ordinary tokens.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesloom.operators.barrier import evaluate_once
from salesloom.session import materialize

# (kind, what a text must match to be searched, pattern, group that holds the value, least characters of it)
FORMATS = [
    ("assign", r"(?i:password|passwd|secret|token|api_?key)",
     r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", "AKIA", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]{16}", "(?<![0-9a-f])[0-9a-f]{16,}+", 0, 16),
]
RANDOM = "random"
# Sixteen characters or more, not only of signs, which rulers and table borders have.
TOKEN = r"(?<![A-Za-z0-9_+/-])(?=[_+/-]*+[A-Za-z0-9])[A-Za-z0-9_+/-]{16,}+"
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789_+/-"
SIZE = len(ALPHABET) + 1
# Kinds of characters and how many each has.
KINDS = [("[a-z]", 26), ("[A-Z]", 26), ("[0-9]", 10), ("[_+/-]", 4)]
SINGLE = 0.05  # share of the single characters' frequencies in that of pairs
# Words that names in programs, settings and paths are made of.
NAME_WORDS = """
abstract access account action active adapter address admin agent align amount archive array asset async attribute audio auth
author average backup balance base batch begin binary block board body boolean bootstrap border box branch bridge browser
buffer build bundle button byte cache calendar callback cancel card catalog category cell center chain change channel char
check child chunk city class clean client clock close cluster code collection color column command comment commit common
compare component config connect consumer container content context control convert cookie copy core count country create
currency current cursor customer daily data database date debug decimal default delete delivery depth description design
detail device dialog digest direct disable disk display document domain double download draft driver dynamic edge edit element
email enable encode end engine entity entry enum env error event example exception execute exit expire export express extension
external extra factory failure feature fetch field file filter final find first flag float folder font footer force form
format forward frame free from full function gateway general generate get global grid group guide half handle hash head
health height hidden high history home host hour html http icon identifier ignore image import index info init inner input insert
install instance integer interface internal interval invoice item java job join json keep kernel key keyword kind label language
large last layer layout lead left length level library light limit line link list listen load local lock log logic long
lookup loop mail main manager map mark master match media member memory menu merge message metadata method metric middle migration
minimum minute mobile mode model module monitor month mouse move multi name native network next node none normal note notification
null number object offset online open operation option order origin output owner package page panel parameter parent parse
part patch path pattern payment pending percent period permission person phone photo pixel place plan platform player plugin
point policy pool port position post power prefix preview price primary print priority private process product profile
progress project property protocol provider proxy public publish purchase quality quantity query queue quick quote random
range rate read ready receive record redirect reference region register release remote remove render repeat replace report
request require reset resource response rest result retry return review right role root route row rule run sample save scale
schema scope screen script search second section select send sequence serial server service session setting setup shape share
shop short show shutdown sign simple single site size skip small socket sort source space spec split stack stage standard start
state static status step stock stop storage store stream street string style submit success summary support switch symbol
sync system table tag target task team temp template term test text theme thread time title toggle tool top total trace track
transaction transfer tree trigger type unit unique update upload url usage user util valid value variable vector vendor
version video view virtual visible wait warning web week weight widget width window word worker wrapper write year zone
"""
SPAN = "struct<start:int,rank:int,end:int,kind:string>"


def _matches(text: Column, gate: str, pattern: str, kind: str, rank: int, group: int, least: int) -> Column:
    """Spans of the leftmost matches of ``pattern`` whose ``group`` has at least ``least`` characters."""
    between = F.split(text, pattern, -1)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    parts = F.arrays_zip(F.slice(between, 1, F.greatest(F.size(between) - 1, F.lit(0))).alias("before"),
                         found.alias("found"), value.alias("value"))
    none = F.array().cast(f"array<{SPAN}>")

    def place(done: Column, part: Column) -> Column:
        start = done["at"] + F.char_length(part["before"])
        end = start + F.char_length(part["found"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"))
        kept = F.when(F.char_length(part["value"]) >= least, F.array_append(done["spans"], span)).otherwise(done["spans"])
        return F.struct(end.alias("at"), kept.alias("spans"))

    placed = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), place, lambda d: d["spans"])
    return F.when(text.rlike(gate), placed).otherwise(none)


def known_formats(text: Column) -> Column:
    """Array of spans (start, rank, end, kind) of all secrets in a known format, by start and rank.

    Positions count characters, the end is exclusive.  A null text has none.
    """
    text = F.coalesce(text, F.lit(""))
    return F.array_sort(F.concat(*[_matches(text, gate, pattern, kind, rank, group, least)
                                   for rank, (kind, gate, pattern, group, least) in enumerate(FORMATS)]))


def _other_tokens(text: Column, known: Column) -> Column:
    """Spans of long tokens that touch no known secret."""
    tokens = _matches(F.coalesce(text, F.lit("")), TOKEN, TOKEN, RANDOM, len(FORMATS), 0, 16)
    return F.filter(tokens, lambda t: ~F.exists(known, lambda k: (k["start"] < t["end"]) & (t["start"] < k["end"])))


def _values(text: str, spans: str) -> Column:
    return F.transform(spans, lambda s: F.substring(F.col(text), s["start"] + 1, s["end"] - s["start"]))


def _codes(token: Column) -> Column:
    """Place of each character in the alphabet, from 0; others share the place after the last."""
    return F.transform(F.split(token, ""), lambda c: (F.instr(F.lit(ALPHABET), c) + len(ALPHABET)) % (len(ALPHABET) + 1))


def _steps(token: Column) -> Column:
    """Number of each pair of neighbouring characters."""
    codes = _codes(token)
    return F.zip_with(F.slice(codes, F.lit(1), F.size(codes) - 1), F.slice(codes, F.lit(2), F.size(codes) - 1),
                      lambda a, b: a * (len(ALPHABET) + 1) + b)


class TokenModels(NamedTuple):
    """Logarithms for each pair of neighbouring characters: how much likelier it is in strings like the known
    secrets than in ordinary tokens, and its probability in ordinary tokens."""

    ratio: list[float]
    ordinary: list[float]


def _ordinary_names() -> Iterator[str]:
    """Names in the usual styles of programs, settings, paths and dates."""
    words = NAME_WORDS.split()
    for i in range(len(words)):
        for step in (1, 7, 31):
            parts = [words[(i + k * step) % len(words)] for k in range(3)]
            title = "".join(p.capitalize() for p in parts)
            yield from ("_".join(parts), "_".join(parts).upper(), "-".join(parts), "/" + "/".join(parts), "".join(parts),
                        "".join(parts).upper(), "-".join(parts).upper(), title, parts[0] + title, "/".join(parts).title())
        yield from (f"/{2000 + i % 40}/{1 + i % 12:02}/{words[i]}-{i}", f"{words[i].upper()}_{i}",
                    f"{2000 + i % 40}-{1 + i % 12:02}-{1 + i % 28:02}_{i * 7919 % 1_000_000:06}", f"{words[i]}{i % 100}_v{i % 10}")


def _name_pairs() -> Counter:
    """How often each pair of characters, numbered as in ``_steps``, occurs in ordinary names."""
    return Counter(ALPHABET.index(a) * SIZE + ALPHABET.index(b) for name in _ordinary_names() for a, b in zip(name, name[1:]))


def train_ratio(docs: DataFrame, text_col: str = "text", max_rows: int = 20_000) -> TokenModels:
    """Models of random and of ordinary tokens.

    Learned from about ``max_rows`` rows, those whose text has the smallest
    checksums; all rows, if there are fewer.  In random strings, a pair that
    was never seen counts once; in ordinary ones, its frequency comes from
    that of its second character.
    """
    texts = docs.select(F.col(text_col).alias("text")).where(F.col(text_col).isNotNull())
    total = texts.count()
    sample = texts.where(F.crc32("text") < int(2 ** 32 * min(1.0, max_rows / max(total, 1))) + 1)
    spans = evaluate_once(sample.withColumn("known", known_formats(F.col("text"))), ["known"])
    tokens = spans.select(F.explode(F.concat(
        F.transform(_values("text", "known"), lambda v: F.struct(F.lit(True).alias("random"), F.element_at(
            F.split(v, r"[:=]\x20*[\"']?"), -1).alias("token"))),
        F.transform(F.transform(_other_tokens(F.col("text"), F.col("known")),
                                lambda s: F.substring(F.col("text"), s["start"] + 1, s["end"] - s["start"])),
                    lambda v: F.struct(F.lit(False).alias("random"), v.alias("token")))))).select("col.*")
    distinct = tokens.where(F.char_length("token") > 1).distinct()
    counts = distinct.select("random", F.explode(_steps(F.col("token"))).alias("step")).groupBy("random", "step").count()
    names = _name_pairs()
    pairs = {True: [1.0] * (SIZE * SIZE), False: [float(names[i]) for i in range(SIZE * SIZE)]}
    for r in counts.collect():  # at most two rows for each pair of characters
        pairs[r["random"]][r["step"]] += r["count"]
    total = sum(pairs[False])
    single = [(sum(pairs[False][second::SIZE]) / total + 1 / SIZE) / 2 for second in range(SIZE)]
    ratio, ordinary = [], []
    for first in range(SIZE):
        random, usual = (pairs[flag][first * SIZE:(first + 1) * SIZE] for flag in (True, False))
        logs = [math.log((1 - SINGLE) * n / max(sum(usual), 1) + SINGLE * s) for n, s in zip(usual, single)]
        ordinary += logs
        ratio += [math.log(n / sum(random)) - log for n, log in zip(random, logs)]
    return TokenModels(ratio, ordinary)


def find_secrets(docs: DataFrame, models: TokenModels, text_col: str = "text", least_ratio: float = 12.0) -> DataFrame:
    """``docs`` with ``secret_spans``: known formats and tokens at least ``least_ratio`` nats likelier random.

    An existing column of that name is replaced.
    """
    ratio, ordinary = (F.split(F.lit(",".join(f"{x:.4f}" for x in logs)), ",").cast("array<double>") for logs in models)
    text = F.col(text_col)
    known = evaluate_once(docs.withColumn("secret_spans", known_formats(text)), ["secret_spans"])

    def total(steps: Column, table: Column) -> Column:
        return F.aggregate(steps, F.lit(0.0), lambda done, s: done + F.get(table, s))

    def likelihood(span: Column) -> Column:
        token = F.substring(text, span["start"] + 1, span["end"] - span["start"])
        steps = F.filter(_steps(token), lambda s: s % (SIZE + 1) != 0)  # a repeated character tells nothing new
        drawn_from = sum(F.when(token.rlike(kind), n).otherwise(0) for kind, n in KINDS)
        evenly = -F.size(steps) * F.log(drawn_from.cast("double")) - total(steps, ordinary)
        return F.greatest(total(steps, ratio), evenly)

    random = F.filter(_other_tokens(text, F.col("secret_spans")), lambda s: likelihood(s) >= least_ratio)
    return evaluate_once(known.withColumn("secret_spans", F.array_sort(F.concat("secret_spans", random))),
                         ["secret_spans"])


def redact(docs: DataFrame, text_col: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """Replace the texts of ``secret_spans`` by ``mark`` and drop that column; overlapping spans get one mark."""
    gaps = F.aggregate(
        "secret_spans", F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<from:int,to:int>>").alias("gaps")),
        lambda a, s: F.struct(F.greatest(a["at"], s["end"]).alias("at"), F.when(
            (s["start"] >= a["at"]) | (F.size(a["gaps"]) == 0),
            F.array_append(a["gaps"], F.struct(a["at"].alias("from"), s["start"].alias("to")))).otherwise(a["gaps"])
            .alias("gaps")),
        lambda a: F.array_append(a["gaps"], F.struct(a["at"].alias("from"), F.char_length(text_col).alias("to"))))
    clean = F.array_join(F.transform(gaps, lambda g: F.substring(F.col(text_col), g["from"] + 1, g["to"] - g["from"])), mark)
    return docs.withColumn(text_col, F.when(F.size("secret_spans") > 0, clean).otherwise(F.col(text_col))) \
        .drop("secret_spans")
