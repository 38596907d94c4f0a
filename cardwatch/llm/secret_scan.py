"""Secrets in texts: known shapes, and strings too random to be words.

Three patterns find credentials by shape.  Beyond them, every long run of
token characters is a candidate: a window slides over it while the counts
of the characters in the window, and the Shannon entropy they give, are
updated from the character that enters and the one that leaves.  A window
above the limit of the candidate's character class marks it, unless the
allow list names it.  Everything is built from DataFrame functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGNMENT = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
HEX_RUN = r"[0-9a-f]{32,}"
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
KINDS = ("assign", "access", "hex", "entropy")

WINDOW = 20
#: Least entropy in bits per character of a window, by character class; 20 different characters have 4.3.
HEX_LIMIT, MIXED_LIMIT = 3.0, 3.7
#: Candidates that are no secrets: words, numbers, paths and slugs of words, placeholders.
ALLOWED = (r"^[A-Za-z]+$", r"^[0-9_/+-]+$", r"^[A-Za-z]*([-_/+]+[A-Za-z]*)+$", r"(?i)example|placeholder|xxxx|0000")

_FIRST, _SLOTS = ord("+"), ord("z") - ord("+") + 1


def _once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed a single time, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _pass(items: Column, start: Column, none: Column, step) -> Column:
    """One pass over ``items``: ``step(state, item)`` gives the next ``state`` and what is ``found`` (an array).

    Appending to an array copies it, so results gather in blocks of about
    the square root of the number of items.
    """
    def block_pass(state: Column, block: Column) -> Column:
        def add(s: Column, item: Column) -> Column:
            return _once(step(s["state"], item), lambda r: F.struct(
                r["state"].alias("state"), F.when(F.size(r["found"]) > 0, F.concat(s["found"], r["found"]))
                .otherwise(s["found"]).alias("found")))

        return _once(F.aggregate(block, F.struct(state["state"].alias("state"), none.alias("found")), add), lambda r: F.struct(
            r["state"].alias("state"), F.concat(state["blocks"], F.array(r["found"])).alias("blocks")))

    def blocks(all_items: Column) -> Column:
        length = F.ceil(F.sqrt(F.size(all_items))).cast("int") + 1
        return F.transform(F.sequence(F.lit(0), F.floor(F.size(all_items) / length).cast("int")),
                           lambda i: F.slice(all_items, i * length + 1, length))

    return F.aggregate(_once(items, blocks), F.struct(start.alias("state"), F.array(none).alias("blocks")), block_pass,
                       lambda s: F.flatten(s["blocks"]))


def _no_spans() -> Column:
    return F.expr("cast(array() as array<struct<start:int,rank:int,end:int,value:string>>)")


def _matches(text: Column, pattern: str, rank: int, keep=None) -> Column:
    """Spans of all leftmost matches: gaps between matches and the matches themselves give the places."""
    found, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(2)) if keep is not None else found
    parts = F.arrays_zip(gaps.alias("gap"), found.alias("match"), value.alias("value"))

    def step(at: Column, part: Column) -> Column:
        start = at + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), part["value"].alias("value"))
        held = part["match"].isNotNull() & (F.lit(True) if keep is None else keep(part["value"]))
        return F.struct(end.alias("state"), F.when(held, F.array(span)).otherwise(_no_spans()).alias("found"))

    return F.when(text.rlike(pattern), _pass(parts, F.lit(0), _no_spans(), step)).otherwise(_no_spans())


def _apart(shaped: Column, candidates: Column) -> Column:
    """Candidates that touch no shaped span, in one pass over both in order.

    Candidates do not touch each other, so at most one waits for a shaped
    span that begins before its end.
    """
    nothing = F.struct(F.lit(-1).alias("start"), F.lit(0).alias("rank"), F.lit(-1).alias("end"), F.lit("").alias("value"))
    last = F.struct(F.lit(2**31 - 1).alias("start"), F.lit(len(KINDS)).alias("rank"), F.lit(2**31 - 1).alias("end"), F.lit("").alias("value"))

    def step(state: Column, span: Column) -> Column:
        waiting, shape = state["waiting"], span["rank"] < len(KINDS) - 1
        over = span["start"] >= waiting["end"]
        free = (span["rank"] == len(KINDS) - 1) & (span["start"] >= state["reached"])
        return F.struct(
            F.struct(F.when(shape, F.greatest(state["reached"], span["end"])).otherwise(state["reached"]).alias("reached"),
                     F.when(free, span).otherwise(nothing).alias("waiting")).alias("state"),
            F.when(over & (waiting["end"] > 0), F.array(waiting)).otherwise(_no_spans()).alias("found"))

    ordered = F.concat(F.array_sort(F.concat(shaped, candidates)), F.array(last))
    return F.when(F.size(shaped) == 0, candidates).when(F.size(candidates) == 0, candidates).otherwise(
        _pass(ordered, F.struct(F.lit(0).alias("reached"), nothing.alias("waiting")), _no_spans(), step))


def peak_entropy(candidate: Column, window: int = WINDOW) -> Column:
    """Highest Shannon entropy, in bits per character, of any ``window`` neighbouring characters.

    With counts c the entropy is log2(w) - sum(c log2 c) / w, so each step
    changes the sum only by the terms of the two characters that move.
    """
    codes = F.transform(F.split(candidate, ""), lambda ch: F.ascii(ch) - F.lit(_FIRST))
    state = F.struct(F.array_repeat(F.lit(0), _SLOTS).alias("counts"), F.lit(0.0).alias("sum"),
                     F.lit(float("inf")).alias("least"), F.lit(0).alias("at"), codes.alias("codes"))

    def term(count: Column) -> Column:
        return F.when(count > 1, count * F.log2(count.cast("double"))).otherwise(F.lit(0.0))

    def step(s: Column, entering: Column) -> Column:
        leaving = F.when(s["at"] >= window, F.get(s["codes"], s["at"] - window)).otherwise(F.lit(-1))
        left = F.coalesce(F.get(s["counts"], leaving), F.lit(0))
        came = F.get(s["counts"], entering) - F.when(entering == leaving, 1).otherwise(0)
        total = s["sum"] + term(left - 1) - term(left) + term(came + 1) - term(came)
        counts = F.transform(s["counts"], lambda c, i: c + F.when(i == entering, 1).otherwise(0)
                             - F.when(i == leaving, 1).otherwise(0))
        return F.struct(counts.alias("counts"), total.alias("sum"),
                        F.when(s["at"] >= window - 1, F.least(s["least"], total)).otherwise(s["least"]).alias("least"),
                        (s["at"] + 1).alias("at"), s["codes"].alias("codes"))

    return F.aggregate(codes, state, step, lambda s: F.lit(math.log2(window)) - s["least"] / window)


def _random_looking(value: Column) -> Column:
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | value.rlike(pattern)
    limit = F.when(value.rlike("^([0-9a-f]+|[0-9A-F]+)$"), HEX_LIMIT).otherwise(MIXED_LIMIT)
    return F.when(allowed, F.lit(False)).otherwise(peak_entropy(value) >= limit)


def scan_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``secrets``: an array of (start, end, kind) over the whole text, in order.

    Places count characters (code points), the end exclusive.  ``entropy``
    spans that touch a span of another kind are left out.  NULL and empty
    texts have none.  An existing column ``secrets`` is replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    shaped = F.concat(_matches(text, ASSIGNMENT, 0, keep=lambda v: F.length(v) >= 8),
                      _matches(text, ACCESS_KEY, 1), _matches(text, HEX_RUN, 2))
    kinds = F.array(*[F.lit(k) for k in KINDS])
    marked = (docs.withColumn("_shaped", shaped).withColumn("_candidates", _matches(text, CANDIDATE, 3)))
    fresh = F.filter(_apart(F.col("_shaped"), F.col("_candidates")), lambda c: _random_looking(c["value"]))
    ordered = F.array_sort(F.concat("_shaped", fresh))
    return (marked.withColumn("secrets", F.transform(ordered, lambda s: F.struct(
                s["start"].alias("start"), s["end"].alias("end"), F.get(kinds, s["rank"]).alias("kind"))))
            .drop("_shaped", "_candidates"))


def summarise_secrets(scanned: DataFrame) -> DataFrame:
    """Per document: counts by shape, a digest of the shaped spans, and all spans as text."""
    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return scanned.select("doc_id", count("assign"), count("access"), count("hex"),
                          F.sha2(joined(F.filter("secrets", lambda s: s["kind"] != "entropy")), 256).alias("base_sha256"),
                          joined(F.col("secrets")).alias("spans"), count("entropy"))
