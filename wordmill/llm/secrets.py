"""Credentials and other secret strings in text.

Three patterns find assignments to secret-sounding names, access key ids and long
hexadecimal strings.  Other long strings are judged by two character Markov
models, one of random strings and one of ordinary identifiers and words: what the
random model explains better is taken as a secret.  Everything runs as built-in
Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# kind: (pattern, least length, the group that the length applies to)
BASE_PATTERNS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 2),
    "access": (r"AKIA[A-Z0-9]{14,}", 18, 0),
    "hex": (r"[0-9a-f]{16,}", 16, 0),
}
KINDS = [*BASE_PATTERNS, "random"]

# Strings that the Markov models judge: whole runs of at least 20 such characters.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"

# Mean log-likelihood ratio for each pair of neighbouring characters from which a string is random.
MIN_RATIO = 0.7

# The ordinary model learns from the words of so many documents and from these identifiers.
SAMPLE_DOCUMENTS = 500
SAMPLE_STRINGS = 5000
IDENTIFIERS = """
getUserAccountSettings parse_http_response_headers MAX_CONNECTION_TIMEOUT_SECONDS org/apache/spark/sql/functions
createTemporaryDirectory test_returns_empty_list_for_missing_key application-configuration-service README_FIRST
InternalServerErrorException calculateMonthlyInterestRate user_profile_image_url node_modules/package/index
content-security-policy AbstractSingletonFactoryBean is_valid_email_address usr/local/share/documents/reports
deserializeJsonObject update_last_modified_timestamp background-color-secondary DEFAULT_MAXIMUM_BUFFER_SIZE
http_client_retry_count customerOrderRepository spring-boot-starter-parent chapter_12_section_3_figure_7
release-notes-version-2024-03-15 IMG_20240315_120000 sales_report_2023_q4_final invoice-number-000123456
----------------------------------------------- ================================================
________________________________________________ 00000000000000000000000000 1234567890123456789012345
""".split()

SPANS = "array<struct<start:int,kind:int,end:int,value:string>>"
BLOCK = 128

# Characters from U+007F on count as one.
CODES = 128


def labelled_strings(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``value, random``: examples of random strings and of ordinary ones.

    Random strings are digests in Base64 and in letters and digits.  Ordinary
    ones are ``IDENTIFIERS``, and all words without a digit in the
    ``SAMPLE_DOCUMENTS`` different documents that are chosen by a hash.
    """
    spark = documents.sparkSession
    digest = F.base64(F.unhex(F.sha2(F.col("id").cast("string"), 256)))
    mixed = F.when(F.col("id") % 2 == 0, digest).otherwise(F.regexp_replace(digest, "[+/=]", ""))
    random = spark.range(SAMPLE_STRINGS).select(mixed.alias("value"), F.lit(True).alias("random"))
    known = spark.createDataFrame([(x,) for x in IDENTIFIERS], "value string")
    texts = documents.select(F.col(key).cast("string").alias("key"), F.col(text).alias("text")).where(F.col("text").isNotNull())
    # Only about four times as many texts as needed are gathered, however many there are.
    share = min(4 * SAMPLE_DOCUMENTS / max(texts.count(), 1), 1.0)
    draw = F.xxhash64("key", "text")
    sample = (texts.select(draw.alias("draw"), "text").where(F.pmod("draw", F.lit(1 << 40)) <= int(share * (1 << 40)))
              .groupBy("draw").agg(F.min("text").alias("text")).orderBy("draw").limit(SAMPLE_DOCUMENTS))
    words = sample.select(F.explode(F.split("text", r"[^\p{L}\p{M}_-]+")).alias("value")).where(F.length("value") > 1)
    return random.unionByName(known.unionByName(words).withColumn("random", F.lit(False)))


def codes(value: Column) -> Column:
    """Character codes, all non-ASCII characters as one."""
    return F.transform(F.split(value, ""), lambda c: F.least(F.ascii(c), F.lit(CODES - 1)))


def learn_ratios(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio, random against ordinary, of each character given
    the one before; the entry of ``(a, b)`` is at ``a * CODES + b``."""
    pairs = (samples.select("random", codes(F.col("value")).alias("c")).where(F.size("c") > 1)
             .select("random", F.inline(F.arrays_zip(F.expr("slice(c, 1, size(c) - 1)").alias("a"),
                                                     F.expr("slice(c, 2, size(c) - 1)").alias("b")))))
    counts = {(r["random"], r["a"], r["b"]): r["count"] for r in pairs.groupBy("random", "a", "b").count().collect()}
    totals: dict[tuple[bool, int], int] = {}
    for (random, a, _), n in counts.items():
        totals[random, a] = totals.get((random, a), 0) + n

    def likelihood(random: bool, a: int, b: int) -> float:
        return log((counts.get((random, a, b), 0) + 0.5) / (totals.get((random, a), 0) + 0.5 * CODES))

    return [likelihood(True, a, b) - likelihood(False, a, b) for a in range(CODES) for b in range(CODES)]


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def later(a: Column, b: Column) -> Column:
    return F.greatest(a, b)


def before_each(values: Column, start: Column, add: Callable[[Column, Column], Column]) -> Column:
    """For each of ``values``, all those before it combined by ``add`` (a sum or maximum).

    Appending to an array copies it, so results are put together in blocks.
    """
    def total(part: Column, first: Column) -> Column:
        return F.aggregate(part, first, add)

    def block(values: Column, number: Column) -> Column:
        return F.slice(values, number * BLOCK + 1, F.lit(BLOCK))

    def inside(part: Column, first: Column) -> Column:
        def step(seen: Column, value: Column) -> Column:
            return F.struct(add(seen["now"], value).alias("now"), F.concat(seen["all"], F.array(seen["now"])).alias("all"))
        return F.aggregate(part, F.struct(first.alias("now"), F.array().cast("array<int>").alias("all")), step, lambda seen: seen["all"])

    def whole(values: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor(F.size(values) / BLOCK).cast("int"))
        return with_value(F.transform(numbers, lambda n: total(block(values, n), start)), lambda totals: F.flatten(F.transform(
            numbers, lambda n: inside(block(values, n), total(F.slice(totals, F.lit(1), n), start)))))

    return with_value(values, whole)


def match_spans(text: Column, pattern: str, kind: str) -> Column:
    """Array of ``(start, kind, end, value)`` of the matches of ``pattern``;
    ``kind`` is its place in ``KINDS``, and positions count code points."""
    pieces = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), 0),
                        lambda gap, value: F.struct(F.length(gap).alias("gap"), F.length(value).alias("size"), value.alias("value")))

    def placed(pieces: Column) -> Column:
        at = before_each(F.transform(pieces, lambda p: p["gap"] + p["size"]), F.lit(0), lambda total, size: total + size)
        return F.zip_with(pieces, at, lambda p, at: F.struct(
            (at + p["gap"]).alias("start"), F.lit(KINDS.index(kind)).alias("kind"), (at + p["gap"] + p["size"]).alias("end"),
            p["value"].alias("value")))

    # The piece after the last match has no value.
    found = with_value(F.filter(pieces, lambda p: p["value"].isNotNull()), placed)
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(SPANS))


def apart_from_base(spans: Column) -> Column:
    """``spans`` (sorted) without those of kind ``random`` that overlap another kind's."""
    random = KINDS.index("random")
    far = F.lit(2 ** 31 - 1)
    reach = before_each(F.transform(spans, lambda s: F.when(s["kind"] == random, 0).otherwise(s["end"])), F.lit(0), later)
    after = F.reverse(before_each(F.transform(F.reverse(spans), lambda s: F.when(s["kind"] == random, far).otherwise(s["start"])),
                                  far, lambda a, b: F.least(a, b)))
    judged = F.zip_with(spans, F.arrays_zip(reach.alias("reach"), after.alias("after")), lambda s, near: F.struct(
        s.alias("span"), ((s["kind"] != random) | (near["reach"] <= s["start"]) & (near["after"] >= s["end"])).alias("apart")))
    return F.transform(F.filter(judged, lambda j: j["apart"]), lambda j: j["span"])


def find_secrets(documents: DataFrame, ratios: list[float], text: str = "text", min_ratio: float = MIN_RATIO) -> DataFrame:
    """Add the column ``secrets``: an array of ``(start, kind, end, value)``,
    sorted, with ``kind`` as its place in ``KINDS``.

    Spans of the patterns are leftmost and don't overlap within a kind.  Random
    strings are added where no pattern has matched.  A null or empty text has no
    spans.  A column ``secrets`` of the input is replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    # As one text that the planner turns into an array once; an array of literals is slow to plan.
    table = F.split(F.lit(",".join(map(repr, ratios))), ",").cast("array<double>")

    def keep(kind: str) -> Column:
        pattern, least, group = BASE_PATTERNS[kind]
        spans = match_spans(whole, pattern, kind)
        return F.filter(spans, lambda s: F.length(F.regexp_extract(s["value"], pattern, group)) >= least) if group else spans

    def is_random(value: Column) -> Column:
        c = codes(value)
        steps = F.zip_with(F.slice(c, 1, F.size(c) - 1), F.slice(c, 2, F.size(c) - 1),
                           lambda a, b: F.element_at(table, a * CODES + b + 1))
        return F.aggregate(steps, F.lit(0.0), lambda total, x: total + x) >= min_ratio * (F.length(value) - 1)

    free = F.filter(match_spans(whole, CANDIDATE, "random"), lambda s: is_random(s["value"]))
    spans = F.array_sort(F.concat(*(keep(k) for k in BASE_PATTERNS), free))
    return documents.withColumn("secrets", with_value(spans, lambda s: F.when(F.size(s) > 0, apart_from_base(s)).otherwise(s)))


def redact(text: Column, secrets: Column, mark: str = "[SECRET]") -> Column:
    """``text`` with each span of ``secrets`` replaced by ``mark``; overlapping
    spans become one mark."""
    def ends(spans: Column) -> Column:
        return F.transform(spans, lambda s: s["end"])

    # Places in a text are found by counting from its start, so each block of spans is cut from its own piece.
    def block(spans: Column) -> Column:
        first = F.element_at(spans, 1)["at"]
        piece = F.struct(first.alias("first"), F.substring(text, first + 1, F.array_max(ends(spans)) - first).alias("text"))
        return with_value(piece, lambda own: F.array_join(F.transform(spans, lambda s: F.when(
            s["start"] >= s["at"], F.concat(F.substring(own["text"], s["at"] - own["first"] + 1, s["start"] - s["at"]), F.lit(mark)))), ""))

    def marked(spans: Column) -> Column:
        placed = F.zip_with(spans, before_each(ends(spans), F.lit(0), later), lambda s, at: F.struct(
            s["start"].alias("start"), s["end"].alias("end"), at.alias("at")))
        numbers = F.sequence(F.lit(0), F.floor((F.size(spans) - 1) / BLOCK).cast("int"))
        parts = with_value(placed, lambda all_: F.transform(numbers, lambda n: with_value(
            F.slice(all_, n * BLOCK + 1, F.lit(BLOCK)), block)))
        return F.concat(F.array_join(parts, ""), F.substring(text, F.array_max(ends(spans)) + 1, F.length(text)))

    return F.when(F.size(secrets) > 0, with_value(secrets, marked)).otherwise(text)
