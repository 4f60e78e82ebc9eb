"""Secret scans that link the parts of a credential.

Strong patterns (assigned passwords and tokens, access key ids, long hexadecimal strings)
are reported wherever they stand. Login names, bare mixed-case keys and web addresses are
harmless alone; such weak parts are reported only when their complement stands within
``SCOPE`` characters: a key needs an identifier, an identifier needs a secret, an address
needs both. The parts are paired by an interval join on scope-wide bins, so a join key never
holds more parts than fit into three scopes of text.

Everything runs as DataFrame expressions. Positions are code points, ends exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.session import cut_lineage
from tessella.sources.tables import table

SCOPE = 200
MASK = "[secret]"

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{24,}"
LOGIN = r"""(?i:username|user|login|client_?id|account)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}"""
# A bare key has upper and lower case letters and digits.
KEY = r"(?<![A-Za-z0-9/+=_-])(?=[a-z0-9/+_-]*[A-Z])(?=[A-Z0-9/+_-]*[a-z])(?=[A-Za-z/+_-]*[0-9])[A-Za-z0-9/+_-]{20,}={0,2}(?![A-Za-z0-9/+=_-])"
ENDPOINT = r"""\bhttps?://[^\s"'<>]+"""

# Part kinds in the order in which equal starts are listed.
KINDS = ("assign", "access", "hex", "login", "key", "endpoint")
SPANS = "array<struct<start:int,kind:int,end:int>>"


def _spans(kind: str, pattern: str, least: int = 1, keep=None) -> Column:
    """Leftmost non-overlapping matches of ``pattern`` in ``text`` that have ``least`` characters.

    The lengths of the matches and of the text between them add up to the positions.
    """
    found = F.arrays_zip(F.split("text", pattern, -1).alias("gap"), F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("match"))

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.char_length(part["gap"])
        end = start + F.coalesce(F.char_length(part["match"]), F.lit(0))
        wanted = part["match"].isNotNull() & (end - start >= least)
        if keep is not None:
            wanted &= keep(part["match"])
        span = F.array(F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(wanted, F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans")).cast(
            f"struct<at:int,spans:{SPANS}>"
        )

    none = F.array().cast(SPANS)
    start = F.struct(F.lit(0).alias("at"), none.alias("spans")).cast(f"struct<at:int,spans:{SPANS}>")
    return F.when(F.col("text").rlike(pattern), F.aggregate(found, start, add, lambda s: s["spans"])).otherwise(none)


def scan(docs: DataFrame) -> DataFrame:
    """``docs`` with ``strong_spans`` and ``weak_spans`` of the texts; null texts have none.

    Weak parts inside a strong span are left out. Earlier columns of these two names are
    replaced, all others pass through.
    """
    strong = F.concat(
        _spans("assign", ASSIGN, keep=lambda m: F.char_length(F.regexp_extract(m, ASSIGN, 2)) >= 6),
        _spans("access", ACCESS, 20),
        _spans("hex", HEX),
    )
    weak = F.concat(_spans("login", LOGIN), _spans("key", KEY), _spans("endpoint", ENDPOINT))
    apart = lambda w: ~F.exists("strong_spans", lambda s: (s["start"] < w["end"]) & (w["start"] < s["end"]))
    return (
        docs.drop("strong_spans", "weak_spans")
        .withColumn("strong_spans", F.array_sort(strong))
        .withColumn("weak_spans", F.array_sort(F.filter(weak, apart)))
    )


def listed(spans: Column | str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    one = lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])
    return F.array_join(F.transform(spans, one), ",")


def link(scanned: DataFrame) -> DataFrame:
    """``scanned`` with ``linked_spans``: the weak parts whose complement stands close by.

    Texts with equal parts are judged once. Only texts with weak parts take part in a shuffle.
    """
    scanned = scanned.drop("linked_spans")
    print_of = F.sha2(F.concat_ws(";", listed("strong_spans"), listed("weak_spans")), 256)
    found = scanned.where(F.size("weak_spans") > 0).withColumn("_parts", print_of)
    parts = (
        found.select("_parts", F.explode(F.concat("strong_spans", "weak_spans")).alias("p"))
        .select("_parts", "p", F.floor(F.col("p.start") / SCOPE).alias("bin"))
        .distinct()
    )
    kind = lambda column, *names: F.col(f"{column}.kind").isin([KINDS.index(n) for n in names])
    around = F.explode(F.sequence(F.col("bin") - 1, F.col("bin") + 1)).alias("bin")
    near = (
        parts.where(kind("p", "login", "key", "endpoint")).select("_parts", F.col("p").alias("weak"), around)
        .join(parts, ["_parts", "bin"])
        .where(F.abs(F.col("p.start") - F.col("weak.start")) <= SCOPE)
        .groupBy("_parts", "weak")
        .agg(F.bool_or(kind("p", "access", "login")).alias("identifier"), F.bool_or(kind("p", "assign", "hex", "key")).alias("secret"))
    )
    complete = (
        F.when(kind("weak", "key"), F.col("identifier"))
        .when(kind("weak", "login"), F.col("secret"))
        .otherwise(F.col("identifier") & F.col("secret"))
    )
    links = cut_lineage(near.where(complete).groupBy("_parts").agg(F.array_sort(F.collect_list("weak")).alias("linked_spans")))
    none = F.array().cast(SPANS)
    alone = scanned.where(F.size("weak_spans") == 0).withColumn("linked_spans", none)
    joined = found.join(links, "_parts", "left").withColumn("linked_spans", F.coalesce("linked_spans", none)).drop("_parts")
    return alone.unionByName(joined)


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every strong or linked span of ``text`` replaced by ``MASK``.

    Overlapping spans become one mask. All rows and columns stay; texts without secrets and
    null texts are unchanged.
    """
    names = docs.columns
    state = "struct<at:int,text:string>"

    def add(done: Column, span: Column) -> Column:
        gap = F.substring(F.col("text"), done["at"] + 1, span["start"] - done["at"])
        new = F.struct(span["end"].alias("at"), F.concat(done["text"], gap, F.lit(MASK)).alias("text"))
        longer = F.struct(F.greatest(done["at"], span["end"]).alias("at"), done["text"].alias("text"))
        return F.when(span["start"] >= done["at"], new.cast(state)).otherwise(longer.cast(state))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text")).cast(state)
    rest = lambda done: F.concat(done["text"], F.substring(F.col("text"), done["at"] + 1, F.char_length("text")))
    spans = F.array_sort(F.concat("strong_spans", "linked_spans"))
    masked = F.when(F.size(spans) > 0, F.aggregate(spans, start, add, rest)).otherwise(F.col("text"))
    # Stored, because linking reads the spans twice and a scan costs more than a read.
    return link(cut_lineage(scan(docs))).withColumn("text", masked).select(names)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Counts, digest and full list of the secrets in every document."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    count = lambda name: F.size(F.filter("strong_spans", lambda s: s["kind"] == KINDS.index(name))).cast("long").alias(f"n_{name}")
    return link(cut_lineage(scan(docs).drop("text"))).select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(listed("strong_spans"), 256).alias("base_sha256"),
        listed(F.array_sort(F.concat("strong_spans", "linked_spans"))).alias("spans"),
    )
