"""Secrets in texts: known patterns, and strings that pass as random.

Keys and tokens are random strings. A battery of tests looks for order in each
long string with digits: are its symbols equally frequent, do they cross the
middle of the alphabet as often as chance has it, does a symbol depend on the
one before? Strings with clear order are let go, the others are reported. Of
a path with clear order, the parts between slashes are tested as well.
Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The base patterns in order of report: the expression, the group that is measured, its least length.
PATTERNS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 1, 16),
    "hex": (r"[0-9a-f]{32,}", 1, 32),
}
#: A string to test: at least 20 symbols of an encoding, with a digit among them.
TOKEN = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{20,}+"
#: The same between slashes, for keys in paths.
PART = TOKEN.replace("/", "")
#: Encodings by their symbols in order; the first that has all symbols of a string is taken.
HEX, UPPER_HEX = "0123456789abcdef", "0123456789ABCDEF"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
BASE62 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
ENCODINGS = [HEX, UPPER_HEX, BASE32, BASE62, BASE62 + "+/", BASE62 + "-_", BASE62 + "+/-_"]

#: Values that ``running`` merges by themselves.
BLOCK = 256


def let(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def running(values: Column, start: int, merge) -> Column:
    """Whole numbers merged up to each one, such as running sums or maxima.

    An array that grows is copied with each step, so blocks are merged by
    themselves first: thousands of values then cost little more than their number.
    """
    none = F.array().cast("array<int>")

    def fold(items: Column) -> Column:
        return F.aggregate(items, none, lambda done, x: F.concat(done, F.array(
            merge(F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit(start)), x))))

    def joined(blocks: Column) -> Column:
        return let(fold(F.transform(blocks, lambda b: F.try_element_at(b, F.lit(-1)))), lambda totals: F.flatten(F.transform(
            blocks, lambda b, i: let(F.coalesce(F.get(totals, i - 1), F.lit(start)), lambda before: F.transform(b, lambda x: merge(before, x))))))

    def cut(items: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor(F.greatest(F.size(items) - 1, F.lit(0)) / BLOCK).cast("int"))
        return let(F.transform(numbers, lambda i: fold(F.slice(items, i * BLOCK + 1, F.lit(BLOCK)))), joined)

    return let(values, cut)


def matches(text: Column, pattern: str, group: int = 1) -> Column:
    """``start``, ``end`` (code points) and ``value`` of the leftmost matches of ``pattern`` in ``text``.

    ``value`` is the given group, counting the whole match as group 1.
    """
    walk = F.lit(rf"(?s)\G.*?({pattern})")
    steps = F.transform(F.regexp_extract_all(text, walk, F.lit(0)), F.length)
    parts = F.arrays_zip(running(steps, 0, lambda a, b: a + b).alias("end"), F.regexp_extract_all(text, walk, F.lit(1)).alias("match"),
                         F.regexp_extract_all(text, walk, F.lit(group)).alias("value"))
    found = F.transform(parts, lambda p: F.struct(
        (p["end"] - F.length(p["match"])).alias("start"), p["end"].alias("end"), p["value"].alias("value")))
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast("array<struct<start: int, end: int, value: string>>"))


def normal_tail(z: Column) -> Column:
    """The chance that a standard normal variable exceeds ``z``, to about four digits."""
    return 1 / (1 + F.exp(F.least(1.5976 * z + 0.070566 * z * z * z, F.lit(600.0))))


def order_found(token: Column) -> Column:
    """How clearly a string is ordered: -10 log10 of the battery's p-value, rounded down; null for symbols not in TOKEN."""
    fitting = F.coalesce(*[F.when(token.rlike(f"^[{a.replace('-', '')}{'-' * ('-' in a)}]+$"), F.lit(a)) for a in ENCODINGS])

    def battery(k: Column, middle: Column, symbols: Column, codes: Column) -> Column:
        n = F.size(codes).cast("double")
        pairs = F.sequence(F.lit(1), F.size(codes) - 1)
        squares = F.aggregate(F.array_distinct(symbols), F.lit(0.0),
                              lambda total, v: total + F.pow(n - F.length(F.replace(token, v, F.lit(""))), F.lit(2.0)))
        uneven = (k / n * squares - n - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n)
        crossings = F.size(F.filter(pairs, lambda i: (codes[i] > middle) != (codes[i - 1] > middle)))
        runs = F.abs(crossings - (n - 1) / 2) * 2 / F.sqrt(n - 1)
        products = F.aggregate(pairs, F.lit(0.0), lambda total, i: total + (codes[i] - middle) * (codes[i - 1] - middle))
        serial = F.abs(products) * 12 / (k * k - 1) / F.sqrt(n - 1)
        p = 3 * F.least(normal_tail(uneven), 2 * normal_tail(runs), 2 * normal_tail(serial))
        return F.floor(-10 * F.log10(F.least(p, F.lit(1.0)))).cast("int")

    def coded(alphabet: Column, symbols: Column) -> Column:
        size = F.length(alphabet).cast("double")
        return let(F.transform(symbols, lambda x: F.instr(alphabet, x) - 1),
                   lambda codes: let(size, lambda k: let((k - 1) / 2, lambda middle: battery(k, middle, symbols, codes))))

    return let(fitting, lambda alphabet: F.when(alphabet.isNotNull(), let(F.split(token, F.lit("")), lambda symbols: coded(alphabet, symbols))))


def length_class(token: Column) -> Column:
    return F.floor(F.log2(F.length(token))).cast("int")


def order_limits(documents: DataFrame, text_col: str, false_share: float) -> list[int]:
    """For each class of lengths, from which order on a string is taken as not random.

    Tests of short strings are weak, so each class is judged by itself: at most
    ``false_share`` of the strings let go are random (Benjamini-Hochberg over
    p-values rounded up to tenths of a power of ten). All documents count; the
    driver receives one number for each class.
    """
    whole = documents.select(F.explode(F.regexp_extract_all(text_col, F.lit(TOKEN), F.lit(0))).alias("token"))
    parts = F.when(F.col("token").contains("/"), F.regexp_extract_all("token", F.lit(PART), F.lit(0))).otherwise(F.array())
    tokens = whole.select(F.explode(F.concat(F.array("token"), parts)).alias("token"))
    steps = (tokens.select(length_class(F.col("token")).alias("length"), order_found(F.col("token")).alias("step"))
             .where("step is not null").groupBy("length", "step").count())
    of_class = Window.partitionBy("length")
    clear = (steps.withColumn("all", F.sum("count").over(of_class))
             .withColumn("beyond", F.sum("count").over(of_class.orderBy(F.desc("step"))))
             .where(F.col("all") * F.pow(F.lit(10.0), -F.col("step") / 10) <= false_share * F.col("beyond"))
             .groupBy("length").agg(F.min("step").alias("limit")))
    limits = {r["length"]: r["limit"] for r in clear.collect()}
    return [limits.get(i, 2**31 - 1) for i in range(32)]


def find_secrets(documents: DataFrame, false_share: float = 0.05,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``base`` and ``added`` for every row: arrays of ``start``, ``rank``, ``kind``, ``end``.

    ``base`` has the matches of the known patterns by start; ``added`` the
    random strings that touch none of them. Positions count code points, ends
    are exclusive. A null or empty text has no spans; rows with equal ids stay
    apart.
    """
    limits = F.array(*map(F.lit, order_limits(documents, text_col, false_share)))

    def spans(kind: str, rank: int, found: Column) -> Column:
        return F.transform(found, lambda m: F.struct(
            m["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), m["end"].alias("end")))

    text = F.coalesce(text_col, F.lit(""))
    base = [spans(kind, rank, F.filter(matches(text, pattern, group), lambda m: F.length(m["value"]) >= least))
            for rank, (kind, (pattern, group, least)) in enumerate(PATTERNS.items())]

    def not_ordered(token: Column) -> Column:
        """The string itself if it passes as random, else those of its parts between slashes that do."""
        parts = F.transform(matches(token["value"], PART), lambda m: F.struct(
            (token["start"] + m["start"]).alias("start"), (token["start"] + m["end"]).alias("end"), m["value"].alias("value")))
        strings = F.when(token["value"].contains("/"), F.concat(F.array(token), parts)).otherwise(F.array(token))
        random = F.filter(strings, lambda m: order_found(m["value"]) < limits[length_class(m["value"])])
        return let(random, lambda found: F.when(F.get(found, F.lit(0)) == token, F.array(token)).otherwise(found))

    tokens = F.flatten(F.transform(matches(text, TOKEN), not_ordered))
    def apart(all_: Column) -> Column:
        """The random strings among all spans, sorted by start, that end before the next known pattern and start after the last."""
        known = lambda span: span["rank"] < len(PATTERNS)
        ends = running(F.transform(all_, lambda x: F.when(known(x), x["end"]).otherwise(0)), 0, F.greatest)
        starts = F.transform(F.reverse(all_), lambda x: F.when(known(x), x["start"]).otherwise(2**31 - 1))
        placed = F.arrays_zip(all_.alias("span"), ends.alias("end"), F.reverse(running(starts, 2**31 - 1, F.least)).alias("next"))
        return F.transform(F.filter(placed, lambda p: ~known(p["span"]) & (p["end"] <= p["span"]["start"]) & (p["span"]["end"] <= p["next"])),
                           lambda p: p["span"])

    found = documents.select(F.col(id_col), F.array_sort(F.concat(*base)).alias("base"), spans("random", len(PATTERNS), tokens).alias("random"))
    both = (F.size("base") > 0) & (F.size("random") > 0)
    return found.select(id_col, "base", F.when(both, let(F.array_sort(F.concat("base", "random")), apart)).otherwise(F.col("random")).alias("added"))
