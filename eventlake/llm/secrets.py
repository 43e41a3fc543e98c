"""Find secrets in documents and drop false positives with a random forest.

Every run of letters, digits and the signs that keys and passwords hold is a candidate,
several in one word included, as in minified JSON. Ordinary words of the documents are set
aside by a look-up. A forest trained on labelled findings judges all other runs by length,
changes between letters and digits, how much of them common words cover, where they lie and
which runs stand next to them. Everything runs as column expressions and Spark's own forest.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlake.sources.scratch import stored

RUN = "[A-Za-z0-9+/_=.!@$%&-]+"
SIGNS_AROUND = ".,;:!?%&$@()[]{}<>'\"*"
NEXT_PARAMETER = "&(?=[A-Za-z0-9_]+=)"  # in web addresses, where & ends a value
SHORTEST = 4  # shorter values are guessed at once
# Values that look like keys. Others are ordinary words unless the forest finds a secret.
KEY_LIKE = r"^(?=.*[0-9]).{16,}$"
# Ordinary words follow many different words, however often a text is copied; a password
# that is passed around mostly follows the same few.
DICTIONARY_WORDS = 100_000  # a few MB; every task holds them
LEAST_PREDECESSORS = 8
COVERING_WORDS = 300
NEIGHBOUR_BUCKETS = 64
TREES = 40
SEED = 5
# Path parts that mark files whose secrets are seldom real.
HARMLESS_PATHS = r"(?i)(^|[/._-])(tests?|examples?|samples?|docs?|fixtures?|lock)([/._-]|$)"


def common_words(documents: DataFrame) -> DataFrame:
    """The commonest ordinary words (plain, uses) of all texts, at most DICTIONARY_WORDS.

    A word is made of at most 16 Latin letters. Its predecessors are told apart by 64 hash
    values, one bit each, so a word's state is two integers."""
    texts = documents.where("text <> ''").select(F.split("text", r"[\x20\x09-\x0D]+").alias("word"))
    pairs = F.arrays_zip("word", F.concat(F.array(F.lit(None).cast("string")), "word").alias("before"))
    plain = F.btrim(F.lower("word"), F.lit(SIGNS_AROUND)).alias("plain")
    before = F.expr("shiftleft(1L, cast(pmod(xxhash64(lower(before)), 64) as int))").alias("before")
    words = texts.select(F.inline(pairs)).select(plain, before)
    words = words.where(F.col("plain").rlike(r"^\p{IsLatin}{1,16}$")).groupBy("plain").agg(F.count("*").alias("uses"), F.bit_or("before").alias("before"))
    return words.where(F.bit_count("before") >= LEAST_PREDECESSORS).orderBy(F.desc("uses"), "plain").limit(DICTIONARY_WORDS).select("plain", "uses")


def _found(documents: DataFrame, dictionary: DataFrame) -> DataFrame:
    """doc_id, path, position (of the word in the text, from 0), place (of the run in the
    word, from 0), value (without a full stop at its end) and neighbours (up to three runs
    before, from the same word or the three before it, and one after, lower-case) of every
    run that is no ordinary word. `path` is the column of that name, else `source`, else
    null. Null and empty texts have none."""
    path = next((F.col(c) for c in ("path", "source") if c in documents.columns), F.lit(None)).cast("string")
    words = F.split(F.regexp_replace("text", NEXT_PARAMETER, '"'), r"[\x20\x09-\x0D]+")
    ordinary = F.broadcast(dictionary.select("plain"))
    texts = documents.where("text <> ''").select("doc_id", path.alias("path"), words.alias("word"))
    # Each word beside the three before it and the one after.
    later = [F.concat(F.array_repeat(F.lit(None).cast("string"), k), "word").alias(f"before{k}") for k in (3, 2, 1)]
    following = F.slice("word", 2, F.size("word")).alias("after")
    placed = texts.select("doc_id", "path", F.posexplode(F.arrays_zip("word", *later, following)).alias("position", "at")).select("doc_id", "path", "position", "at.*")
    placed = placed.where(F.length("word") >= SHORTEST).withColumn("plain", F.btrim(F.lower("word"), F.lit(SIGNS_AROUND))).join(ordinary, "plain", "left_anti")

    # Only unusual words are taken apart.
    runs = lambda *near: F.regexp_extract_all(F.concat_ws(" ", *near), F.lit(RUN), F.lit(0))
    parts = placed.select("doc_id", "path", "position", runs("before3", "before2", "before1").alias("before"), runs("word").alias("own"), runs("after").alias("after"))
    parts = parts.select("doc_id", "path", "position", F.size("before").alias("first"), F.concat("before", "own", "after").alias("runs"), F.posexplode("own").alias("place", "run"))
    plain = lambda run: F.rtrim(F.lower(run), F.lit(".!%&$@"))
    at = lambda k: F.get("runs", F.col("first") + F.col("place") + k)
    neighbours = F.array_compact(F.array(*[plain(at(k)) for k in (-1, -2, -3, 1)]))
    found = parts.select("doc_id", "path", "position", "place", F.rtrim("run", F.lit(".")).alias("value"), plain(F.col("run")).alias("plain"), neighbours.alias("neighbours"))
    return found.where(F.length("value") >= SHORTEST).join(ordinary, "plain", "left_anti")


def candidates(documents: DataFrame, dictionary: DataFrame) -> DataFrame:
    """The runs that are no ordinary word, with what the forest judges them by."""
    short = dictionary.where(F.length("plain").between(4, 6)).orderBy(F.desc("uses"), "plain").limit(COVERING_WORDS)
    return _found(documents, dictionary).withColumns(_measures([r["plain"] for r in short.collect()]))


def _any_of(words: list[str]) -> str:
    """A pattern for any of the words, grouped by their first two letters for speed."""
    ends: dict[str, dict[str, list[str]]] = {}
    for word in words:
        ends.setdefault(word[0], {}).setdefault(word[1], []).append(word[2:])
    return "|".join(f"{a}(?:{'|'.join(f'{b}(?:{"|".join(rest)})' for b, rest in more.items())})" for a, more in ends.items()) or "$."


def _measures(covering: list[str]) -> dict[str, Column]:
    value = F.col("value")
    length = F.length(value).cast("double")
    # Places where one kind of character follows another.
    changes = "(?<=[a-z])[^a-z]|(?<=[A-Z])[^A-Z]|(?<=[0-9])[^0-9]|(?<=[^A-Za-z0-9])[A-Za-z0-9]"
    covered = F.regexp_replace(F.lower(value), _any_of(covering), "")
    return {
        "length": length,
        "changes": F.regexp_count(value, F.lit(changes)) / length,
        "digits": F.regexp_count(value, F.lit("[0-9]")) / length,
        "variety": F.size(F.array_distinct(F.split(value, ""))) / length,
        "covered": 1 - F.length(covered) / length,
        "harmless_path": F.coalesce(F.col("path").rlike(HARMLESS_PATHS), F.lit(False)).cast("double"),
    }


def train(labelled: DataFrame, dictionary: DataFrame) -> PipelineModel:
    """A forest from labelled findings: rows of doc_id, text (the lines around one
    candidate), is_secret, and path or source. Both outcomes should occur.

    `value` names the candidate; without it, it is the longest one, those with digits first.
    The other runs of the text teach what is no secret."""
    named = F.col("value") if "value" in labelled.columns else F.lit(None).cast("string")
    labels = labelled.select("doc_id", F.col("is_secret").cast("double").alias("label"), named.alias("named")).where("label is not null")
    longest = Window.partitionBy("doc_id").orderBy(F.col("value").rlike("[0-9]").desc(), F.length("value").desc(), "position", "place")
    rows = candidates(labelled, dictionary).join(labels, "doc_id").withColumn("order", F.row_number().over(longest))
    chosen = F.when(F.col("named").isNull(), F.col("order") == 1).otherwise(F.endswith("value", "named"))
    rows = rows.withColumn("label", F.when(chosen, F.col("label")).otherwise(0.0)).drop("named", "order")
    steps = [
        HashingTF(inputCol="neighbours", outputCol="words_around", numFeatures=NEIGHBOUR_BUCKETS, binary=True),
        VectorAssembler(inputCols=[*_measures([]), "words_around"], outputCol="features"),
        RandomForestClassifier(numTrees=TREES, maxDepth=8, seed=SEED, featureSubsetStrategy="onethird"),
    ]
    return Pipeline(stages=steps).fit(stored(rows, "findings"))


def scan(documents: DataFrame, labelled: DataFrame) -> DataFrame:
    """Every long value with digits of every document, and every other value that is judged
    a secret, ordinary words aside: doc_id, position, place, value_sha256 (the value itself is not passed on),
    probability and is_secret.

    Null and empty texts give no rows; repeated rows give their findings again; null ids
    stay null.
    """
    dictionary = stored(common_words(documents), "dictionary")
    judged = train(labelled, dictionary).transform(candidates(documents, dictionary))
    probability = vector_to_array("probability")[1]
    judged = judged.select("doc_id", "position", "place", "value", probability.alias("probability")).where((F.col("probability") >= 0.5) | F.col("value").rlike(KEY_LIKE))
    return judged.select("doc_id", "position", "place", F.sha2("value", 256).alias("value_sha256"), "probability", (F.col("probability") >= 0.5).alias("is_secret"))
