"""Find credentials in text, and tell them from look-alikes with a random forest.

Everything runs as Spark expressions and Spark's own forest.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Names of settings that hold credentials, not those of authors, tokenizers or secretaries.
NAMES = r"(?:pass(?:word|wd|phrase|(?![a-z]))|pwd|secret(?!ar)|token(?!i[sz]|s)|api[_-]?key|access[_-]?key|credential|auth(?!or(?!i[sz])))"
#: Runs of at least 16 key characters that hold a digit or begin with capitals alone.
KEY = r"(?<![A-Za-z0-9+/_-])(?=[A-Z]{12}|[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{16,}+={0,2}"
#: What such a setting is given: all that is quoted, or else all up to a space or quote but for final punctuation.
VALUE = (
    r"(?<=[\s:=\"'])(?<=[:=]\s{0,8}[\"']?)(?<=(?i:" + NAMES + r")\w{0,64}[\"']?\s{0,8}[:=]\s{0,8}[\"']?)"
    r"(?:(?<=\")[^\"\r\n]++(?=\")|(?<=')[^'\r\n]++(?=')|(?<![\"'])[^\s\"']*[^\s\"'.,:;)\]}>])"
)
CANDIDATE = f"{VALUE}|{KEY}"
#: Assignments and prefixes that give a credential away.
ASSIGNED = r"(?i)" + NAMES + r"\w*[\"']?\s*[:=]\s*[\"']?$"
#: Unquoted words and expressions after such a name, as in prose and program code.
PLAIN = r"^([A-Za-z]?[a-z]*|[A-Za-z_][\w.]*[(\[.].*)$"
ISSUED = r"^(AKIA[A-Z2-7]{16}|gh[pousr]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{10,}|sk_live_[A-Za-z0-9]{16,})$"
#: Numbers, UUIDs, dates and digests, which are no credentials.
HARMLESS = r"^([0-9+/_-]+|[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12})$"
HARMLESS_BEFORE = r"(?i)(commit|sha-?\d*|md5|checksum|digest|uuid|isbn|etag|revision)\W{0,4}$"
SAMPLE_PATH = r"(?i)(test|example|sample|fixture|mock|docs?/)"
#: Most different labelled findings that the forest is trained on, half of them of each label; None is all of them.
TRAINING_ROWS: int | None = None
#: The dictionary holds so many of the most common words of all texts.
DICTIONARY_WORDS = 1000
#: Neighbouring words are told apart by so many hash values.
WORD_HASHES = 32
FEATURES = ["length", "transitions", "digits", "upper", "distinct", "coverage", "assigned", "digest_word", "quoted", "sample_path", "words"]


def candidates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``path``, ``candidate`` and the text ``before`` and ``after`` it, for each string that could be a credential."""
    pieces = F.split("text", CANDIDATE, -1)
    found = F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0))
    return (
        docs.where(F.col("text").rlike(CANDIDATE))
        .select("doc_id", F.col("source").alias("path"), pieces.alias("pieces"), found.alias("found"))
        .select("doc_id", "path", "pieces", F.posexplode("found").alias("place", "candidate"))
        .select(
            "doc_id",
            "path",
            "candidate",
            F.right(F.get("pieces", F.col("place")), F.lit(48)).alias("before"),
            F.left(F.get("pieces", F.col("place") + 1), F.lit(24)).alias("after"),
        )
    )


def labelled(findings: DataFrame) -> DataFrame:
    """Findings that are plainly credentials or plainly not, as ``label`` 1 and 0; the rest are left out."""
    plain = F.col("candidate").rlike(PLAIN) & ~F.col("before").rlike("[\"']$")
    harmless = F.col("candidate").rlike(HARMLESS) | F.col("before").rlike(HARMLESS_BEFORE) | plain
    secret = F.col("before").rlike(ASSIGNED) | F.col("candidate").rlike(ISSUED)
    return findings.withColumn("label", F.when(harmless, 0.0).when(secret, 1.0)).where("label is not null")


def _dictionary(docs: DataFrame) -> list[str]:
    """Common words of at least four letters, by the number of texts that hold them."""
    words = docs.select(F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\b[a-z]{4,}\b"), F.lit(0)))).alias("word"))
    counts = words.groupBy("word").count().where("count > 1")
    return [row["word"] for row in counts.orderBy(F.desc("count"), "word").limit(DICTIONARY_WORDS).collect()]


def _features(findings: DataFrame, dictionary: list[str]) -> DataFrame:
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace("candidate", "[a-z]+", "a"), "[A-Z]+", "A"), "[0-9]+", "0")
    length = F.length("candidate")
    lower = F.lower("candidate")
    words = F.array(*map(F.lit, dictionary)).cast("array<string>")
    covered = F.aggregate(words, F.lit(0), lambda n, w: n + F.when(F.contains(lower, w), F.length(w)).otherwise(0))
    flag = lambda column, pattern: F.coalesce(F.col(column).rlike(pattern), F.lit(False)).cast("double")
    near = F.regexp_extract_all(F.lower(F.concat_ws(" ", "before", "after")), F.lit("[a-z]{2,}"), F.lit(0))
    described = findings.select(
        "*",
        near.alias("near"),
        length.cast("double").alias("length"),
        (F.length(kinds) / length).alias("transitions"),
        (F.length(F.regexp_replace("candidate", "[^0-9]", "")) / length).alias("digits"),
        (F.length(F.regexp_replace("candidate", "[^A-Z]", "")) / length).alias("upper"),
        (F.size(F.array_distinct(F.split("candidate", ""))) / length).alias("distinct"),
        F.least(F.lit(1.0), covered / length).alias("coverage"),
        flag("before", ASSIGNED).alias("assigned"),
        flag("before", HARMLESS_BEFORE).alias("digest_word"),
        flag("before", "[\"']$").alias("quoted"),
        flag("path", SAMPLE_PATH).alias("sample_path"),
    )
    return HashingTF(numFeatures=WORD_HASHES, binary=True, inputCol="near", outputCol="words").transform(described)


def _training_rows(examples: DataFrame) -> DataFrame:
    """Each different labelled finding once with and once without the text around it."""
    different = examples.groupBy("candidate", "before", "label").agg(F.min("path").alias("path"), F.min("after").alias("after"))
    shown = different.orderBy(F.xxhash64("candidate", "before"), "candidate", "before")
    if TRAINING_ROWS is not None:
        shown = shown.where("label = 1").limit(TRAINING_ROWS // 2).union(shown.where("label = 0").limit(TRAINING_ROWS // 2))
    return shown.unionByName(shown.withColumns({"before": F.lit(""), "after": F.lit("")}))


def find_secrets(docs: DataFrame, examples: DataFrame | None = None, least: float = 0.5) -> DataFrame:
    """Credentials in whole texts.

    ``docs`` has ``doc_id``, ``text`` and ``source``, which serves as the path; other columns
    are ignored. ``examples`` are labelled findings with ``path``, ``candidate``, ``before``,
    ``after`` and ``label`` (1.0 for a credential); without them, the findings in ``docs`` that
    are plain from their context are the examples. Each example is shown a second time without
    the text around it, so that the forest also learns what credentials look like where the context tells
    nothing. Returns one row per candidate: ``doc_id``,
    ``path``, ``candidate``, ``before``, ``after``, ``probability`` and ``is_secret``. Null and
    empty texts have no candidates, repeated rows have theirs repeatedly, and an empty table
    gives no rows. If the examples are all of one kind, that kind is the answer; without any,
    every candidate counts as a secret.
    """
    findings = candidates(docs.select("doc_id", "text", "source")).checkpoint()
    dictionary = _dictionary(docs)
    examples = labelled(findings) if examples is None else examples
    shown = _training_rows(examples)
    shown = _features(shown, dictionary).select("label", *FEATURES).checkpoint()
    labels = [r["label"] for r in shown.select("label").distinct().collect()]
    if len(labels) == 2:
        vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
        forest = RandomForestClassifier(numTrees=30, maxDepth=8, featureSubsetStrategy="onethird", seed=11).fit(vectors.transform(shown))
        judged = forest.transform(vectors.transform(_features(findings, dictionary)))
        judged = judged.withColumn("probability", vector_to_array("probability")[1])
    else:
        judged = findings.withColumn("probability", F.lit(labels[0] if labels else 1.0))
    return judged.select("doc_id", "path", "candidate", "before", "after", "probability", (F.col("probability") >= least).alias("is_secret"))


def mask_secrets(docs: DataFrame) -> DataFrame:
    """The documents with each credential in their text replaced by ``[secret]``; no document is dropped.

    A credential that could be an ordinary word is replaced only where it is assigned, and any other everywhere.

    Takes and returns all columns of ``docs``; ``n_chars``, where there is one, follows the new
    text. Rows are told apart by their text, so those without a ``doc_id`` are masked too.
    """
    key = F.xxhash64("text")
    found = find_secrets(docs.select(key.alias("doc_id"), "text", "source")).where("is_secret")
    found = found.groupBy(F.col("doc_id").alias("key")).agg(F.sort_array(F.collect_set("candidate"), asc=False).alias("found"))
    hidden = F.transform(
        F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)),
        lambda value: F.when(F.array_contains("found", value), F.lit("[secret]")).otherwise(value),
    )
    pieces = F.zip_with(F.split("text", CANDIDATE, -1), hidden, lambda piece, value: F.concat(piece, F.coalesce(value, F.lit(""))))
    unusual = F.filter("found", lambda secret: secret.rlike("^(?=.*[0-9]).{8,}|^.{16,}"))
    masked = F.aggregate(unusual, F.array_join(pieces, ""), lambda text, secret: F.replace(text, secret, F.lit("[secret]")))
    rows = docs.select(F.struct("*").alias("row"), "text", key.alias("key")).join(found, "key", "left")
    changed = F.col("row").withField("text", masked)
    if "n_chars" in docs.columns:
        changed = changed.withField("n_chars", F.length(changed["text"]).cast(docs.schema["n_chars"].dataType))
    return rows.select(F.when(F.col("found").isNull(), F.col("row")).otherwise(changed).alias("row")).select("row.*")
