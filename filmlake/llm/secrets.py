"""Secret scans: known forms of credentials, and strings too random to be words.

Three patterns find assignments of passwords and tokens, access keys and long hexadecimal
strings. Beyond them, every long run of key characters is a candidate. A window slides over it, and its Shannon entropy is kept up by the counts of the
one character that enters and the one that leaves. Random strings reach an entropy that
depends on the class of their characters (digits, hexadecimal, letters, letters and digits,
others). An allow-list clears harmless strings that look random. Everything is Spark expressions,
whose time grows with the length of a text, however many matches it has.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.llm.documents import free_name, own_columns, read_documents

#: Known forms: a pattern, and what a match must satisfy to count.
KINDS = {
    "assign": r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": "AKIA[A-Z0-9]+",
    "hex": "[0-9a-f]+",
}
#: Runs of key characters, at least as long as a window.
CANDIDATE = "[A-Za-z0-9+/_=\x01-]{20,}"
WINDOW = 20
#: Classes of characters from narrow to wide, and the least entropy, in bits per character, of a
#: window of random ones. Ten digits can't exceed 3.3 bits; long words come close to random letters.
CLASSES = (("[0-9]+", 2.8), ("[0-9a-f]+|[0-9A-F]+", 3.0), ("[A-Za-z]+", 3.95), ("[A-Za-z0-9]+", 3.6), (".+", 3.8))
#: Harmless: UUIDs, dates and times, dashed or underscored words, paths, placeholders.
ALLOWED = (r"(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", r"[0-9]{4}-[0-9]{2}-[0-9]{2}.*",
           r"(?:[A-Za-z]*+[0-9]{0,4}+[-_/=+]++)++[A-Za-z]*+[0-9]{0,4}+",
           r"(?i).*(example|sample|placeholder|0123456789|abcdefgh).*")
#: Stands for each character of an assignment when the text is searched for more.
_TAKEN = "\x01"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, even if ``use`` reads it for each item of an array."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _sums(numbers: Column, start: Column) -> Column:
    """Running sums of an array on top of ``start``. Appending copies the array made so far."""
    return F.aggregate(numbers, F.struct(start.cast("int").alias("at"), F.array().cast("array<int>").alias("all")),
                       lambda s, n: F.struct((s["at"] + n).alias("at"), F.concat(s["all"], F.array(s["at"] + n)).alias("all")),
                       lambda s: s["all"])


def running_sums(numbers: Column, piece: int = 100) -> Column:
    """Running sums of an array of integers. They are made piece by piece, each on top of the sum of
    those before it, so that little is copied."""
    def pieces(array: Column) -> Column:
        last = F.greatest(F.floor((F.size(array) - 1) / piece), F.lit(0)).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(array, i * piece + 1, piece))

    total = lambda array: F.aggregate(array, F.lit(0), lambda a, n: a + n)
    return _let(numbers, lambda array: _let(pieces(array), lambda cut: F.flatten(F.zip_with(
        cut, _sums(F.transform(cut, total), F.lit(0)), lambda p, end: _sums(p, end - total(p))))))


def _located(text: Column, pattern: str) -> Column:
    """Matches of a pattern, in the order of the text and without overlaps, with their places: an
    array of (start, end, match), in characters from 0, the end exclusive. A place is the sum of
    the matches before it and of the pieces between them."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    lengths = F.zip_with(F.split(text, pattern), matches, lambda gap, m: F.length(gap) + F.coalesce(F.length(m), F.lit(0)))
    return F.when(text.rlike(pattern), F.filter(
        F.zip_with(running_sums(lengths), matches, lambda end, m: F.struct(
            (end - F.length(m)).alias("start"), end.alias("end"), m.alias("match"))), lambda s: s["match"].isNotNull())
    ).otherwise(F.array().cast("array<struct<start:int,end:int,match:string>>"))


def random_part(string: Column, window: int = WINDOW) -> Column:
    """The part (start, end) of a string that windows of high entropy cover, or null.

    With counts n of the characters in a window of w, entropy is log2(w) - sum(n log2 n) / w. A
    step changes one count up and one down, and with them two terms of the sum.
    """
    term = lambda n: F.when(n > 1, n * F.log2(n)).otherwise(0.0)
    least = F.lit(CLASSES[-1][1])
    for pattern, bits in reversed(CLASSES[:-1]):
        least = F.when(string.rlike(f"^({pattern})$"), bits).otherwise(least)

    def covered(of: Column) -> Column:
        def step(s: Column, i: Column) -> Column:
            enters = F.array_position(of["known"], F.element_at(of["letters"], i)).cast("int")
            leaves = F.when(i > window, F.array_position(of["known"], F.element_at(of["letters"], F.greatest(
                i - window, F.lit(1)))).cast("int")).otherwise(0)
            counts = F.transform(s["counts"], lambda n, k: n + F.when(k + 1 == enters, 1).otherwise(0)
                                 - F.when(k + 1 == leaves, 1).otherwise(0))
            up = F.element_at(s["counts"], enters)
            down = F.when(leaves > 0, F.element_at(s["counts"], F.greatest(leaves, F.lit(1)))).otherwise(0)
            total = s["total"] + F.when(enters == leaves, 0.0).otherwise(
                term(up + 1) - term(up) + F.when(leaves > 0, term(down - 1) - term(down)).otherwise(0.0))
            high = (i >= window) & (F.log2(F.lit(float(window))) - total / window >= of["least"])
            return F.struct(counts.alias("counts"), total.alias("total"),
                            F.when(high, F.least(s["start"], i - window)).otherwise(s["start"]).alias("start"),
                            F.when(high, i).otherwise(s["end"]).alias("end"))

        begin = F.struct(F.transform(of["known"], lambda _: F.lit(0)).alias("counts"), F.lit(0.0).alias("total"),
                         F.lit(2**31 - 1).alias("start"), F.lit(0).alias("end"))
        return F.aggregate(F.sequence(F.lit(1), F.size(of["letters"])), begin, step,
                           lambda s: F.when(s["end"] > 0, F.struct(s["start"].alias("start"), s["end"].alias("end"))))

    return _let(F.split(string, ""), lambda letters: _let(F.struct(
        letters.alias("letters"), F.array_distinct(letters).alias("known"), least.alias("least")), covered))


def _spans(kind: str, order: int, found: Column) -> Column:
    return F.transform(found, lambda s: F.struct(s["start"].alias("start"), F.lit(order).alias("order"),
                                                 s["end"].alias("end"), F.lit(kind).alias("kind")))


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add ``known`` and ``random``: arrays of (start, order, end, kind) in a document's text.

    ``known`` has the matches of the :data:`KINDS`: assignments of 6 or more characters, access
    keys of 20 or more, hexadecimal strings of 24 or more. ``random`` has further strings of
    high entropy that touch none of those and that the allow-list doesn't clear. Places count
    characters from 0, ends are exclusive. A null text counts as empty.
    """
    names = [free_name(docs, c) for c in ("text_", "assign", "access", "hex", "rest", "known", "random")]
    text, assign, access, hexa, rest, known, random = names
    fits = lambda m: F.length(F.regexp_extract(m, KINDS["assign"], 2)) >= 6
    out = docs.withColumn(text, F.coalesce("text", F.lit("")))
    out = out.withColumns({
        assign: F.filter(_located(F.col(text), KINDS["assign"]), lambda s: fits(s["match"])),
        access: F.filter(_located(F.col(text), KINDS["access"]), lambda s: F.length(s["match"]) >= 20),
        # A shorter hexadecimal run can't count, and no match starts inside a run.
        hexa: _located(F.col(text), "[0-9a-f]{24,}"),
        # The text with its assignments blotted out, each as long as it was.
        rest: F.when(F.col(text).rlike(KINDS["assign"]), F.array_join(F.zip_with(
            F.split(F.translate(text, _TAKEN, " "), KINDS["assign"]), F.regexp_extract_all(text, F.lit(KINDS["assign"]), F.lit(0)),
            lambda gap, m: F.concat(gap, F.when(m.isNull(), "").when(fits(m), F.repeat(F.lit(_TAKEN), F.length(m))).otherwise(m))), ""))
        .otherwise(F.translate(text, _TAKEN, " "))})
    out = out.withColumn(known, F.array_sort(F.concat(*[
        _spans(kind, i, F.col(c)) for i, (kind, c) in enumerate(zip(KINDS, (assign, access, hexa)))])))
    harmless = lambda s: F.lit(False) if not ALLOWED else s.rlike("^(" + "|".join(f"({p})" for p in ALLOWED) + ")$")
    # A candidate is a whole run of key characters, so a known form that touches it lies inside.
    suspects = F.filter(_located(F.col(rest), CANDIDATE), lambda c: ~c["match"].rlike(
        f"{_TAKEN}|[0-9a-f]{{24}}|AKIA[A-Z0-9]{{16}}") & ~harmless(c["match"]))
    parts = F.transform(suspects, lambda c: F.struct(c["start"].alias("at"), random_part(c["match"]).alias("part")))
    found = F.transform(F.filter(parts, lambda p: p["part"].isNotNull()), lambda p: F.struct(
        (p["at"] + p["part"]["start"]).alias("start"), (p["at"] + p["part"]["end"]).alias("end")))
    return out.withColumn(random, _spans("random", len(KINDS), found)).select(*own_columns(docs), known, random)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: doc_id, how many of each known kind, the SHA-256 of their
    list and the list of all, as kind:start:end joined by commas."""
    found = find_secrets(read_documents(spark, folder).select("doc_id", "text"))
    counts = [F.size(F.filter("known", lambda s: s["order"] == i)).cast("long").alias(f"n_{kind}")
              for i, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("known")).cast("binary"), 256).alias("base_sha256"),
                        _listed(F.array_sort(F.concat("known", "random"))).alias("spans"))
