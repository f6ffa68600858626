"""Secrets in texts: known shapes, and tokens that a battery of randomness tests can't tell from noise.

All of it is column expressions. Tokens that look like encoded bytes are tested
for uniform use of their encoding's alphabet and of its capitals, small letters and
digits (chi-squared), for runs above and below its middle, and for correlation between
neighbouring symbols. The
Benjamini-Hochberg procedure, applied per encoding and length, decides which
tokens are not random; the others are reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quizlake.session import cut_lineage

ASSIGN = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
# Runs are matched whole, so their least length can stand in the pattern: 18 and 16 characters.
ACCESS, HEX = "AKIA[A-Z0-9]{14,}", "[0-9a-f]{16,}"
BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "random")
TOKEN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}(?![A-Za-z0-9+/_=-])"
#: Encodings in the order in which they are tried, each with its alphabet.
ENCODINGS = {"hex": "0123456789abcdef", "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
             "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"}
#: Share of random tokens among those that are ruled out.
FALSE_DISCOVERIES = 0.05
#: p-values are counted in steps of this power of two: 0.5, 0.35, 0.25 and so on.
P_STEP, P_STEPS = 0.5, 60


def pieces(text: Column, pattern: str, group: int = 0) -> Column:
    """Gaps between matches with the lengths of the match behind each (null for the last) and of its ``group``."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    part = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    return F.when(F.regexp_like(text, F.lit(pattern)), F.arrays_zip(
        F.transform(F.split(text, pattern), F.length).alias("gap"), F.transform(found, F.length).alias("size"),
        F.transform(part, F.length).alias("part"), (found if pattern == TOKEN else F.transform(found, lambda _: F.lit(None).cast("string")))
        .alias("token")))


def located(rows: DataFrame) -> DataFrame:
    """All matches of ``rows`` with their places: key, rank of the kind, start, end, part and token.

    Running sums of gap and match lengths are the positions, so the work is in proportion to the matches.
    """
    each = F.explode(F.array(*[F.struct(F.lit(i).alias("rank"), F.col(kind).alias("pieces")) for i, kind in enumerate(KINDS)]))
    single = (rows.select("key", each.alias("of")).where("of.pieces IS NOT NULL")
              .select("key", "of.rank", "of.pieces")  # apart, or every match would carry all of them along
              .select("key", "rank", F.posexplode("pieces").alias("number", "piece")).select("key", "rank", "number", "piece.*"))
    before = Window.partitionBy("key", "rank").orderBy("number")
    end = F.sum(F.col("gap") + F.coalesce("size", F.lit(0))).over(before).cast("int")
    return (single.withColumn("end", end).where("size IS NOT NULL")
            .select("key", "rank", (F.col("end") - F.col("size")).alias("start"), "end", "part", "token"))


def tail(z: Column) -> Column:
    """Upper tail of the normal distribution, within 0.0002."""
    z = F.greatest(F.least(z, F.lit(12.0)), F.lit(-12.0))
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * F.pow(z, F.lit(3))))


def tested(tokens: DataFrame) -> DataFrame:
    """Add ``p``: the smallest p-value of the tests, times their number. It is small where a token isn't random.

    The alphabet is taken in four equal parts, so that short tokens have enough symbols in each.
    """
    alphabets = F.create_map(*[F.lit(x) for pair in ENCODINGS.items() for x in pair])
    rows = tokens.withColumn("alphabet", alphabets[F.col("encoding")]).withColumn("size", F.length("alphabet").cast("double"))
    plain = F.translate(F.rtrim(F.col("token"), F.lit("=")), "-_", "+/")
    rows = rows.withColumn("codes", F.transform(F.split(plain, ""), lambda c: F.instr(F.col("alphabet"), c) - 1.0))
    rows = rows.withColumn("parts", F.transform("codes", lambda c: F.floor(c * 4 / F.col("size")))).withColumn(
        "n", F.size("codes").cast("double"))
    rows = rows.withColumns({f"n{i}": F.size(F.filter("parts", F.lit(i).__eq__)).cast("double") for i in range(4)})
    n, ninth = F.col("n"), 2 / 27  # Wilson-Hilferty for three degrees of freedom
    chi = sum(F.pow(F.col(f"n{i}") - n / 4, F.lit(2)) for i in range(4)) * 4 / n
    uniform = tail((F.pow(chi / 3, F.lit(1 / 3)) - (1 - ninth)) / ninth ** 0.5)
    behind = lambda name: F.slice(name, 2, F.size(name))
    before = lambda name: F.slice(name, 1, F.size(name) - 1)
    changes = F.zip_with(before("parts"), behind("parts"), lambda a, b: (a >= 2) != (b >= 2))
    expected = 2 * (F.col("n0") + F.col("n1")) * (F.col("n2") + F.col("n3")) / n  # changes between low and high symbols
    spread = F.sqrt(F.greatest(expected * (expected - 1) / (n - 1), F.lit(1e-6)))
    runs = 2 * tail(F.abs(F.size(F.filter(changes, lambda x: x)) - expected) / spread)
    middle, variance = (F.col("size") - 1) / 2, (F.col("size") * F.col("size") - 1) / 12
    products = F.zip_with(before("codes"), behind("codes"), lambda a, b: (a - middle) * (b - middle))
    serial = 2 * tail(F.abs(F.aggregate(products, F.lit(0.0), lambda a, b: a + b)) / variance / F.sqrt(n - 1))
    # Names use capitals and digits sparingly, whatever part of the alphabet their letters are from.
    shares = {"capitals": F.size(F.filter(F.split(F.col("alphabet"), ""), lambda c: c.rlike("[A-Z]"))) / F.col("size"),
              "small": F.size(F.filter(F.split(F.col("alphabet"), ""), lambda c: c.rlike("[a-z]"))) / F.col("size")}
    counts = {"capitals": F.regexp_count(plain, F.lit("[A-Z]")), "small": F.regexp_count(plain, F.lit("[a-z]"))}
    counts["others"], shares["others"] = n - counts["capitals"] - counts["small"], 1 - shares["capitals"] - shares["small"]
    mixed = sum(F.coalesce(F.try_divide(F.pow(counts[c] - n * shares[c], F.lit(2)), n * shares[c]), F.lit(0.0)) for c in counts)
    free = 2 / 9 / F.when(F.col("encoding") == "base64", 2).otherwise(1)
    mixture = tail((F.pow(mixed * free * 9 / 2, F.lit(1 / 3)) - (1 - free)) / F.sqrt(free))
    rows = rows.withColumns({"uniform": uniform, "runs": runs, "serial": serial, "mixture": mixture})
    return rows.withColumn(
        "p", F.greatest(F.lit(1e-12), F.least(F.lit(1.0), 4 * F.least("uniform", "runs", "serial", "mixture"))))


def inferred(token: Column) -> Column:
    """The narrowest encoding that spells the token; null for digits alone and for lower-case letters alone."""
    return F.when(token.rlike("[A-Z]") | token.rlike("[0-9]") & token.rlike("[a-z]"), F.when(token.rlike("^[0-9a-f]+$"), "hex")
                  .when(token.rlike("^[A-Z2-7]+=*$"), "base32").otherwise("base64"))


def random_tokens(rows: DataFrame, rate: float = FALSE_DISCOVERIES) -> DataFrame:
    """Row keys and spans of the tokens that the tests don't tell from noise.

    Per encoding and length class, the procedure finds the largest p at which at most ``rate`` of the
    tokens up to it would be random. It works on counts per step of p, a few rows a class.
    """
    step = F.least(F.lit(P_STEPS), F.floor(F.log("p") / F.log(F.lit(P_STEP)) * 2)).cast("int")
    measured = cut_lineage(tested(rows.withColumn("encoding", inferred(F.col("token"))).where("encoding is not null"))
                           .select("key", "start", "end", "encoding", F.floor(F.log2(F.length("token")) * 2).alias("long"),
                                   step.alias("step")))
    counts = measured.groupBy("encoding", "long", "step").agg(F.count("*").alias("n"))
    whole = Window.partitionBy("encoding", "long")
    below = whole.orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, 0)
    ruled_out = (counts.withColumn("up_to", F.sum("n").over(below)).withColumn("all", F.sum("n").over(whole))
                 .where(F.pow(F.lit(P_STEP), F.col("step") / 2) * F.col("all") <= rate * F.col("up_to"))
                 .groupBy("encoding", "long").agg(F.min("step").alias("cut")))
    return (measured.join(ruled_out, ["encoding", "long"], "left").where("cut is null or step < cut")
            .select("key", "start", "end"))


def secrets(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, counts of the three base kinds, their digest, and all spans.

    Positions are code points, ends exclusive. Random tokens inside a base span are
    not named again. A null text counts as empty. Repeated rows get a result each.
    """
    text = F.coalesce("text", F.lit(""))
    rows = cut_lineage(docs.select(  # written once, so keys stay the same
        "doc_id", F.monotonically_increasing_id().alias("key"), pieces(text, ASSIGN, 1).alias("assign"),
        pieces(text, ACCESS).alias("access"), pieces(text, HEX).alias("hex"), pieces(text, TOKEN).alias("random")))
    found = cut_lineage(located(rows).where("rank != 0 OR part >= 12"))
    # In order of their starts, a token meets a base span if one before it ends later or the next one starts earlier.
    before = Window.partitionBy("key").orderBy("start", "rank")
    behind = Window.partitionBy("key").orderBy(F.desc("start"), F.desc("rank")).rowsBetween(Window.unboundedPreceding, -1)
    is_base = F.col("rank") < len(BASE_KINDS)
    met = ((F.coalesce(F.max(F.when(is_base, F.col("end"))).over(before), F.lit(0)) > F.col("start"))
           | (F.coalesce(F.min(F.when(is_base, F.col("start"))).over(behind), F.col("end"))
              < F.col("end")))
    loose = found.withColumn("met", met).where(~is_base & ~F.col("met")).select("key", "start", "end", "token")
    spans = found.where(is_base).select("key", "rank", "start", "end").unionByName(
        random_tokens(loose).withColumn("rank", F.lit(len(BASE_KINDS))))
    named = F.struct("start", "rank", F.concat_ws(":", F.element_at(F.lit(list(KINDS)), F.col("rank") + 1), "start", "end").alias("text"))
    joined = lambda wanted: F.array_join(F.transform(F.array_sort(F.collect_list(wanted)), lambda s: s["text"]), ",")
    by_key = spans.groupBy("key").agg(
        *[F.count_if(F.col("rank") == i).alias(f"n_{kind}") for i, kind in enumerate(BASE_KINDS)],
        joined(F.when(is_base, named)).alias("base"), joined(named).alias("spans"))
    return rows.select("doc_id", "key").join(by_key, "key", "left").select(
        "doc_id", *[F.coalesce(f"n_{kind}", F.lit(0).cast("long")).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(F.coalesce("base", F.lit("")), 256).alias("base_sha256"), F.coalesce("spans", F.lit("")).alias("spans"))
