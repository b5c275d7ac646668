"""Secrets in texts: passwords and random-looking strings, told from harmless ones by a random forest.

Keys, tokens and passwords look like card numbers, checksums, addresses and long identifiers. A broad
pattern finds all such strings and whatever is assigned to a name like password; a forest trained on labelled findings judges each one by its own make-up,
its path and its neighbouring words. Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martgraph.llm.frames import free_name, read_documents, stored

CONTEXT_CHARS = 40
#: Most labelled findings that the forest is fitted on, chosen by a hash.
FIT_FINDINGS = 20_000
SECRET_PROBABILITY = 0.5

#: Parts of words that people put into identifiers and file names but that random strings lack.
DICTIONARY = ("account", "address", "admin", "article", "build", "cache", "check", "class", "client",
              "commit", "config", "content", "data", "default", "document", "example", "file", "foobar",
              "group", "image", "index", "item", "license", "mail", "message", "model", "module", "name",
              "number", "object", "order", "package", "page", "phone", "product", "public", "release",
              "report", "sample", "script", "server", "service", "session", "source", "static", "string",
              "style", "system", "table", "test", "text", "title", "update", "user", "value", "version",
              "view", "www", "year", "com", "html", "http", "org")
SECRET_WORDS = "token|secret|password|passwd|pwd|credential|bearer|authorization|api[ _-]?key|access[ _-]?key|private[ _-]?key"
HARMLESS_WORDS = "sha1|sha256|md5|checksum|digest|commit|revision|uuid|version|integrity|example|phone|card|isbn"

#: What stands before a value assigned to a name like those above. The short look back comes first, as few places pass it.
#: Look-behinds need a bound; no common language has names of more than 200 characters after such a word.
_ASSIGNED = (r"""(?<=[:=>]\s{0,2}["'`]?)(?<=(?i:""" + SECRET_WORDS + r""")s?(?:[_-][\w-]{0,200})?["'\]]{0,2}"""
             r"""\s{0,3}[:=]{1,2}>?\s{0,2}["'`]?)(?!(?i:bearer|basic)\s)""")
#: Such a value up to its closing quote or the next white space, whatever its length and alphabet.
_VALUE = (r"""(?:(?<=")(?:[^"\\\n]++|\\.)++(?=")|(?<=')(?:[^'\\\n]++|\\.)++(?=')|(?<=`)[^`\n]++(?=`)"""
          r"""|[^\s"'`](?:\S*[^\s"'`,;])?)""")
#: Elsewhere, at least 16 characters of the alphabets that keys are written in, with a digit among them. The name
#: and the sign of an assignment are not part of them.
_KEY = (r"""(?:(?<![\w+/=~.\-])(?![A-Za-z_][\w.\-]*+=[\w+/~.\-])|(?<=[\w.\-]=)(?!=))"""
        r"""(?=[A-Za-z_+/=~.\-]*[0-9])[\w+/=~.\-]{16,}""")
CANDIDATE = f"{_ASSIGNED}{_VALUE}|{_KEY}"

#: SQL expressions over a finding; each is finite for every finding.
FEATURES = {
    "length": "length(candidate)",
    "distinct_share": "size(array_distinct(split(candidate, ''))) / length(candidate)",
    "digit_share": "length(regexp_replace(candidate, '[^0-9]', '')) / length(candidate)",
    "upper_share": "length(regexp_replace(candidate, '[^A-Z]', '')) / length(candidate)",
    "separator_share": "length(regexp_replace(candidate, '[A-Za-z0-9]', '')) / length(candidate)",
    "transitions": "(regexp_count(candidate, '(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])|(?<=[a-z])(?=[A-Z])"
                   "|(?<=[A-Z])(?=[a-z])')) / length(candidate)",
    "dictionary_share": "1 - length(regexp_replace(candidate, '(?i)" + "|".join(DICTIONARY) + "', '')) / length(candidate)",
    "test_path": "cast(coalesce(path, '') rlike '(?i)test|example|fixture|sample|mock|[.](lock|sum|md)$' as double)",
    "assigned": "cast(before rlike '[:=][ \"\\']*$' as double)",
    "quoted": "cast(before rlike '[\"\\'`]$' and after rlike '^[\"\\'`]' as double)",
    "in_address": "cast(before rlike '(@|://)[^ ]*$' or after rlike '^@' as double)",
    "secret_word": f"cast(before rlike '(?i)({SECRET_WORDS})s?([_-][A-Za-z0-9_-]*)?[^A-Za-z]*$' as double)",
    "harmless_word": f"cast(before rlike '(?i)({HARMLESS_WORDS})[^\\n]*$' as double)",
}


def _pieces(docs: DataFrame, pieces: str, found: str) -> DataFrame:
    """The rows with a candidate, their candidates, and the text before, between and after these."""
    pattern = F.lit(CANDIDATE)
    return (docs.filter(F.regexp_like("text", pattern))
            .withColumn(found, F.regexp_extract_all("text", pattern, F.lit(0)))
            .withColumn(pieces, F.split("text", CANDIDATE, -1)))


def find_candidates(docs: DataFrame) -> DataFrame:
    """Every candidate string of ``docs`` (doc_id, text and an optional path).

    Returns doc_id, text_key (a hash of path and text), place (its number in the text), start (its first
    character's number), candidate, path, and up to ``CONTEXT_CHARS`` characters before and after it. Null
    and empty texts have none; repeated rows give repeated findings.
    """
    path = F.col("path") if "path" in docs.columns else F.lit(None).cast("string")
    rows = docs.select("doc_id", path.alias("path"), "text", F.xxhash64(path, "text").alias("text_key"))
    rows = _pieces(rows, "pieces", "found").withColumn("row_key", F.monotonically_increasing_id())
    each = F.transform("found", lambda candidate, i: F.struct(
        i.alias("place"), candidate.alias("candidate"),
        F.length(F.get("pieces", i)).alias("gap"),
        F.substring(F.get("pieces", i), -CONTEXT_CHARS, CONTEXT_CHARS).alias("before"),
        F.substring(F.get("pieces", i + 1), 1, CONTEXT_CHARS).alias("after")))
    so_far = Window.partitionBy("row_key").orderBy("place")
    end = F.sum(F.col("gap") + F.length("candidate")).over(so_far)
    return (rows.select("doc_id", "path", "text_key", "row_key", F.explode(each).alias("x"))
            .select("doc_id", "path", "text_key", "row_key", "x.*")
            .select("doc_id", "text_key", "place", (end - F.length("candidate")).alias("start"),
                    "candidate", "path", "before", "after"))


def with_features(findings: DataFrame) -> DataFrame:
    """Add the forest's features as one struct column."""
    return findings.withColumn(
        "features", F.struct(*[F.expr(x).cast("double").alias(name) for name, x in FEATURES.items()]))


def label_by_context(findings: DataFrame) -> DataFrame:
    """Add ``is_secret`` where a finding's surroundings leave no doubt, null elsewhere.

    A string assigned to a name like token or password is a secret unless it is plain digits; one without
    such a name that is plain digits, part of an address, dotted or named a checksum is not. Nor are small
    numbers, empty values, placeholders, calls and the words of a sentence. This stands in for reviewed
    findings where there are none.
    """
    named = F.col("features.secret_word") == 1
    plain = F.expr("candidate rlike '^[0-9.+/=_-]+$' or candidate rlike '[.][A-Za-z]+$'")
    harmless = plain | (F.col("features.in_address") == 1) | (F.col("features.harmless_word") == 1)
    idle = F.expr("candidate rlike '^([0-9.]{1,5}|(?i:null|none|nil|true|false|undefined)[^A-Za-z0-9]*|[$<{%].*|[A-Za-z_.]+[(].*)$'"
                  " or (candidate rlike '^[A-Za-z]?[a-z]*$' and before rlike '[:=] *$' and after rlike '^,? [a-z]')")
    return findings.withColumn("is_secret", F.when(idle, False).when(named & (F.col("features.assigned") == 1) & ~plain, True)
                               .when(~named & harmless, False))


def fit_forest(labelled: DataFrame) -> PipelineModel | None:
    """Fit the forest on findings with ``features`` and ``is_secret``; None unless both kinds occur."""
    rows = (labelled.filter(F.col("is_secret").isNotNull())
            .orderBy(F.xxhash64("candidate", "before"), "candidate", "before", "after").limit(FIT_FINDINGS)
            .select(F.col("is_secret").cast("double").alias("label"), "features.*"))
    rows = stored(rows, "labelled_findings")
    if rows.select("label").distinct().count() < 2:
        return None
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="vector")
    forest = RandomForestClassifier(featuresCol="vector", numTrees=30, maxDepth=6, seed=5,
                                    featureSubsetStrategy="sqrt", maxBins=32)
    return PipelineModel([assembler, forest.fit(assembler.transform(rows))])


def judge(findings: DataFrame, forest: PipelineModel | None) -> DataFrame:
    """Replace ``features`` by the chance and the verdict that a finding is a secret.

    Without a forest the labels by context decide, and what they leave open counts as a secret.
    """
    if forest is None:
        sure = F.coalesce(F.col("is_secret"), F.lit(True))
        return (label_by_context(findings).withColumn("probability", sure.cast("double"))
                .withColumn("is_secret", sure).drop("features"))
    judged = forest.transform(findings.select("*", "features.*"))
    return (judged.withColumn("probability", vector_to_array("probability")[1])
            .withColumn("is_secret", F.col("probability") >= SECRET_PROBABILITY)
            .drop("features", "vector", "rawPrediction", "prediction", *FEATURES))


def scan_secrets(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """Find and judge every candidate of ``docs`` (doc_id, text and an optional path).

    ``labelled`` holds reviewed findings (candidate, before, after, path, is_secret). Without it, the
    findings whose context leaves no doubt are used.
    """
    findings = stored(with_features(find_candidates(docs)), "secret_findings")
    labels = label_by_context(findings) if labelled is None else with_features(labelled)
    return judge(findings, fit_forest(labels))


def redact_secrets(docs: DataFrame, labelled: DataFrame | None = None, mask: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; all rows and columns are kept.

    An ``n_chars`` column is brought up to date. Only rows with a secret are shuffled.
    """
    key, marks, pieces, found = (free_name(docs, x) for x in ("text_key", "secrets", "pieces", "found"))
    source = F.col("source") if "source" in docs.columns else F.lit(None).cast("string")
    scanned = scan_secrets(docs.select("doc_id", source.alias("path"), "text"), labelled)
    secrets = (scanned.filter("is_secret").groupBy(F.col("text_key").alias(key))
               .agg(F.collect_set("place").alias(marks)))
    suspects = F.coalesce(F.regexp_like("text", F.lit(CANDIDATE)), F.lit(False))
    rows = _pieces(docs, pieces, found).withColumn(key, F.xxhash64(source, "text")).join(secrets, key, "left")
    masked = F.transform(found, lambda x, i: F.when(F.array_contains(marks, i), F.lit(mask)).otherwise(x))
    joined = F.array_join(F.zip_with(pieces, F.array_append(masked, F.lit("")), lambda x, y: F.concat(x, y)), "")
    rows = rows.withColumn("text", F.when(F.col(marks).isNotNull(), joined).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        rows = rows.withColumn("n_chars", F.when(F.col(marks).isNotNull(), length).otherwise(F.col("n_chars")))
    return docs.filter(~suspects).unionByName(rows.select(*docs.columns))


def secret_findings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every candidate string of the documents with its verdict; the source serves as path."""
    docs = read_documents(spark, folder)
    return scan_secrets(docs.select("doc_id", F.col("source").alias("path"), "text")).drop("text_key")
