"""Secrets in texts: known forms by pattern, and other random-looking strings by entropy.

An entropy candidate is a run of at least WINDOW characters of a key's alphabet. The
Shannon entropy of every window of WINDOW characters is kept up to date from the
counts of the character that enters and the one that leaves. A run is reported whole if
one of its windows looks random: its entropy reaches the limit of its characters, and
letters and digits alternate more often than in names and paths, whose entropy can be as
high. Known forms and pieces that the allow-list matches are blanked out first, so that
what stands beside them in a run is judged by itself.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from math import log2
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantwatch.llm.text_columns import in_blocks, sums_before, with_value
from plantwatch.sources.tables import read_table

#: Known forms in the order in which spans of one start are listed.
FORMS = {
    "assign": r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}+",
    "hex": r"(?<![0-9a-f])[0-9a-f]{24,}+",
}
#: An assigned value shorter than this is no secret.
SHORTEST_VALUE = 6

WINDOW = 20
CANDIDATE = r"(?<![A-Za-z0-9+/=_-])[A-Za-z0-9+/=_-]{20,}+"
#: Lowest entropy in bits a character, and fewest changes between digits, small and capital
#: letters, of a random-looking window by the letters in it. Nearly all windows of random
#: keys reach them. With both kinds of letters a window needs a digit, too.
LIMITS = {"hex": (3.0, 2), "lower": (3.41, 3), "upper": (3.32, 2), "both": (3.65, 4)}
#: Random-looking strings that are harmless: UUIDs, alphabets written out, documentation samples.
ALLOWED = (
    r"(?i)(?<![0-9a-f])[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}(?![0-9a-f])",
    r"(?i)abcdefghij|0123456789|qwertyuiop",
    r"(?i)example|placeholder|your[_-]?(api|secret|token|key)",
    r"^(wJalrXUtnFEMI|K7MDENG)$",
)
#: Where a run is cut into the pieces that ALLOWED is matched with: at / and =, and around long words.
PIECE_ENDS = r"(?<=[/=])|(?=[/=])|(?<![A-Za-z0-9+])(?=[A-Za-z0-9+]{20})|(?<=[A-Za-z0-9+]{20})(?![A-Za-z0-9+])"
REPLACEMENT = "[secret removed]"

_SPANS = "array<struct<start:int,rank:int,kind:string,end:int>>"


def _matches(text: Column, kind: str, pattern: str, group: int = 0) -> Column:
    """All matches as (start, rank, kind, end, value), counted in code points; value is the group's text.

    The text between matches and the matches themselves alternate, so their lengths add up to positions.
    """
    rank = [*FORMS, "entropy"].index(kind)

    def placed(x: Column) -> Column:
        sizes = F.zip_with(F.slice(x["between"], 1, F.size(x["match"])), x["match"], lambda b, m: F.struct(F.length(b).alias("b"), F.length(m).alias("m")))

        def spans(z: Column) -> Column:
            before = sums_before(F.transform(z, lambda s: s["b"] + s["m"]))
            places = F.zip_with(z, before, lambda s, at: F.struct((at + s["b"]).alias("start"), (at + s["b"] + s["m"]).alias("end")))
            return F.zip_with(
                places,
                x["value"],
                lambda p, v: F.struct(p["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), p["end"].alias("end"), v.alias("value")),
            )

        return with_value(sizes, spans)

    found = F.struct(
        F.split(text, pattern, -1).alias("between"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
    )
    return F.when(text.rlike(pattern), with_value(found, placed))


def _c_log_c(count: Column) -> Column:
    return F.when(count > 1, count * F.log2(count)).otherwise(0.0)


def _looks_random(run: Column) -> Column:
    """Whether a window of the run reaches both limits of its characters."""

    def slide(x: Column) -> Column:
        def step(state: Column, i: Column) -> Column:
            enters, leaves = F.get(x["codes"], i), F.coalesce(F.get(x["codes"], i - WINDOW), F.lit(-1))
            more, less = F.get(state["counts"], enters), F.coalesce(F.get(state["counts"], leaves), F.lit(0))
            change = _c_log_c(more + 1) - _c_log_c(more) + _c_log_c(less - 1) - _c_log_c(less)
            total = state["total"] + F.when(enters == leaves, 0.0).otherwise(change)
            counts = F.transform(state["counts"], lambda c, j: c + (j == enters).cast("int") - (j == leaves).cast("int"))
            changes = state["changes"] + F.get(x["changed"], i) - F.coalesce(F.get(x["changed"], i - WINDOW + 1), F.lit(0))
            kind = F.get(x["kinds"], i)
            lower, upper = F.when(kind == "l", i).otherwise(state["lower"]), F.when(kind == "u", i).otherwise(state["upper"])
            digit, other = F.when(kind == "d", i).otherwise(state["digit"]), F.when(F.get(x["hex"], i), state["other"]).otherwise(i)
            entropy, first = F.lit(log2(WINDOW)) - total / WINDOW, i - WINDOW + 1

            def reaches(letters: str) -> Column:
                return (entropy >= LIMITS[letters][0]) & (changes >= LIMITS[letters][1])

            random = (
                F.when(first < 0, False)
                .when(other < first, reaches("hex"))
                .when(upper < first, reaches("lower"))
                .when(lower < first, reaches("upper"))
                .otherwise(reaches("both") & (digit >= first))
            )
            after = F.struct(
                counts.alias("counts"),
                total.alias("total"),
                changes.alias("changes"),
                lower.alias("lower"),
                upper.alias("upper"),
                digit.alias("digit"),
                other.alias("other"),
                random.alias("random"),
            )
            return F.when(state["random"], state).otherwise(after)

        start = F.struct(
            x["zeros"].alias("counts"),
            F.lit(0.0).alias("total"),
            F.lit(0).alias("changes"),
            *(F.lit(-1).alias(last) for last in ("lower", "upper", "digit", "other")),
            F.lit(False).alias("random"),
        )
        return F.aggregate(F.sequence(F.lit(0), F.size(x["codes"]) - 1), start, step, lambda s: s["random"])

    def coded(x: Column) -> Column:
        def changed(kind: Column, i: Column) -> Column:
            pair = F.concat(F.get(x["kinds"], i - 1), kind)
            # A capital before a small letter begins a word.
            return F.coalesce(pair.isin("dl", "du", "ld", "lu", "ud").cast("int"), F.lit(0))

        return with_value(
            F.array_distinct(x["chars"]),
            lambda alphabet: with_value(
                F.struct(
                    F.transform(x["chars"], lambda c: (F.array_position(alphabet, c) - 1).cast("int")).alias("codes"),
                    F.transform(alphabet, lambda _: F.lit(0)).alias("zeros"),
                    F.transform(x["chars"], lambda c: F.lower(c).between("a", "f") | c.between("0", "9")).alias("hex"),
                    F.transform(x["kinds"], changed).alias("changed"),
                    x["kinds"].alias("kinds"),
                ),
                slide,
            ),
        )

    def kind(c: Column) -> Column:
        return F.when(c.between("0", "9"), "d").when(c.between("a", "z"), "l").when(c.between("A", "Z"), "u").otherwise("-")

    chars = F.filter(F.split(run, ""), lambda c: c != "")
    return with_value(chars, lambda c: with_value(F.struct(c.alias("chars"), F.transform(c, kind).alias("kinds")), coded))


def _edited(text: Column, spans: Column, filling: Callable[[Column, Column], Column]) -> Column:
    """The text with ``filling(at, span)`` in place of each span; ``at`` is where the text before it has been dealt with.

    ``spans`` are sorted by start and may overlap. They are replaced in blocks, each within
    its own piece of the text, because finding a position in a text takes time in
    proportion to it.
    """

    def piece(x: Column, begin: Column) -> Column:
        stop = F.greatest(begin, x["last"])

        def replaced(region: Column) -> Column:
            def edit(so_far: Column, s: Column) -> Column:
                between = F.substring(region, so_far["at"] - begin + 1, F.greatest(s["start"] - so_far["at"], F.lit(0)))
                parts = F.concat(so_far["parts"], F.array(between, filling(so_far["at"], s)))
                return F.struct(F.greatest(so_far["at"], s["end"]).alias("at"), parts.alias("parts"))

            start = F.struct(begin.alias("at"), F.expr("cast(array() as array<string>)").alias("parts"))
            return F.aggregate(x["spans"], start, edit, lambda r: F.array_join(r["parts"], ""))

        return with_value(F.substring(text, begin + 1, stop - begin), replaced)

    def joined(blocks: Column) -> Column:
        def begin(i: Column) -> Column:
            return F.coalesce(F.array_max(F.transform(F.slice(blocks, F.lit(1), i), lambda b: b["last"])), F.lit(0))

        pieces = F.transform(blocks, lambda b, i: with_value(begin(i), lambda at: piece(b, at)))
        done = begin(F.size(blocks))
        return F.concat(F.array_join(pieces, ""), F.substring(text, done + 1, F.length(text)))

    def block(some: Column) -> Column:
        return F.struct(some.alias("spans"), F.array_max(F.transform(some, lambda s: s["end"])).alias("last"))

    return with_value(spans, lambda s: with_value(in_blocks(s, block), joined))


def _blanked(text: Column, spans: Column) -> Column:
    """The text with spaces in place of the spans, which are sorted by start."""
    return _edited(text, spans, lambda at, s: F.repeat(F.lit(" "), F.greatest(s["end"] - F.greatest(at, s["start"]), F.lit(0))))


def _candidates(text: Column, allowed: Sequence[str]) -> Column:
    """The runs of a text without their allowed pieces."""
    none = F.expr("cast(array() as array<struct<start:int,rank:int,kind:string,end:int,value:string>>)")

    def harmless(piece: Column) -> Column:
        return reduce(or_, (piece.rlike(a) for a in allowed), F.lit(False))

    def rest(run: Column) -> Column:
        pieces = F.transform(F.split(run["value"], PIECE_ENDS, -1), lambda p: F.when(harmless(p), F.repeat(F.lit(" "), F.length(p))).otherwise(p))
        parts = with_value(F.array_join(pieces, ""), lambda value: _matches(value, "entropy", CANDIDATE))
        moved = F.transform(parts, lambda p: p.withField("start", p["start"] + run["start"]).withField("end", p["end"] + run["start"]))
        return F.coalesce(moved, none)

    runs = F.flatten(F.transform(F.coalesce(_matches(text, "entropy", CANDIDATE), none), rest))
    return F.filter(runs, lambda r: r["value"].rlike("[0-9]") & r["value"].rlike("[A-Za-z]"))


def _with(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """``rows`` with a further column, evaluated once however often it is used later."""
    return rows.select("*", F.explode(F.array(value)).alias(name))


def with_secret_spans(rows: DataFrame, allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """``rows`` with ``spans``, the secrets of ``text`` by start, kind and end as structs of start, rank, kind and end.

    Positions count code points from 0; end is exclusive. Kinds are those of FORMS and
    ``entropy``. A null text has none. The columns ``known``, ``rest`` and ``runs`` are added, too.
    """
    text = F.coalesce("text", F.lit(""))
    none = F.expr(f"cast(array() as {_SPANS})")
    known = []
    for kind, pattern in FORMS.items():
        long_enough = F.filter(_matches(text, kind, pattern, 2 if kind == "assign" else 0), lambda s: F.length(s["value"]) >= SHORTEST_VALUE)
        known.append(F.coalesce(F.transform(long_enough, lambda s: s.dropFields("value")), none))
    rows = _with(rows, "known", F.sort_array(F.concat(*known)))
    rows = _with(rows, "rest", F.when(F.size("known") > 0, _blanked(text, F.col("known"))).otherwise(text))
    rows = _with(rows, "runs", _candidates(F.col("rest"), allowed))
    random = F.transform(F.filter("runs", lambda r: _looks_random(r["value"])), lambda r: r.dropFields("value"))
    return _with(rows, "spans", F.sort_array(F.concat("known", random)))


def _without(text: Column, spans: Column) -> Column:
    return _edited(text, spans, lambda at, s: F.when(s["start"] >= at, F.lit(REPLACEMENT)).otherwise(F.lit("")))


def without_secrets(docs: DataFrame) -> DataFrame:
    """The documents with each secret of ``text`` replaced; rows, other columns and null texts stay as they are."""
    # Under numbers, so that no column has the name of one that the scan adds.
    numbered = {f"column {i}": c for i, c in enumerate(docs.columns)}
    found = with_secret_spans(docs.toDF(*numbered).withColumn("text", F.col(f"column {docs.columns.index('text')}")))
    text = F.when(F.size("spans") > 0, _without(F.col("text"), F.col("spans"))).otherwise(F.col("text"))
    return found.select(*((text if c == "text" else F.col(n)).alias(c) for n, c in numbered.items()))


def _of_kind(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda s: s["kind"] == kind)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts of the known forms, and the spans as text."""
    found = with_secret_spans(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id",
        *(F.size(_of_kind(F.col("known"), kind)).cast("long").alias(f"n_{kind}") for kind in FORMS),
        F.sha2(_listed(F.col("known")), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )
