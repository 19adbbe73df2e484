"""Finding leaked secrets, with a random forest that removes false positives.

Long runs of characters with the look of keys are candidates, also inside code and JSON without spaces, and
so are shorter values behind a keyword or between user and host of an address. Most are none: card numbers, commit ids, placeholders, long
ordinary words. A forest trained on labelled findings judges each by its length, the changes between kinds
of characters, how much of it common words of the corpus explain, the path of the document, and the
neighbouring words. Everything runs as Spark expressions and Spark's own forest.

Defined results for odd input: NULL or blank texts have no candidates; a missing neighbour or path counts
as an empty one; a secret that occurs several times is reported at each place; repeated rows repeat their
findings; an empty table gives no findings. Only the key, path and text columns are read.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewpulse.llm.common import words

MIN_LENGTH = 16
MIN_NAMED_LENGTH = 4  # of values behind a keyword, and of passwords in addresses
DICTIONARY_WORDS = 300
MAX_FINDINGS = 100_000  # labelled findings that a forest is trained on
MEASURES = ["length", "transitions", "digits", "dictionary"]
CONTEXT = ["path", "before", "before2", "after"]

#: A candidate: key characters only, with a digit or very long.
CANDIDATE = r"^(?=[^0-9]*[0-9]|.{24})[A-Za-z0-9+/_=.~-]+$"

KEYWORDS = ("password", "passwd", "passphrase", "passcode", "pass", "pwd", "secret", "token", "key", "credential", "credentials")
KEYWORD = "(?i:" + "|".join(KEYWORDS) + ")"
_KEY, _QUOTE, _END = "[A-Za-z0-9+/_.~-]", r"[\\\"'`]", r"\s\\\"'`,;(){}<>\[\]&"

#: The parts of a text: values behind a keyword, passwords before a host, long keys, signs of assignment, other words.
PART = "|".join([
    rf"(?<={KEYWORD}{_QUOTE}{{0,2}}\s?[=:]{{1,2}}>?\s?{_QUOTE}{{0,2}})[^{_END}=:>][^{_END}]*",
    rf"(?<=:)[^{_END}:/@]+(?=@)",
    rf"{_KEY}{{{MIN_LENGTH},}}(?:={{1,2}}(?![A-Za-z0-9+/_.~=-]))?",
    "[=:]+>?|@",
    rf"(?:(?!{_KEY}{{{MIN_LENGTH}}})[^{_END}=:@|])+"])


def _bare(word: Column) -> Column:
    """The word without quotes and punctuation around it."""
    return F.regexp_replace(word, r"^[\"'`(\[{<,;:]+|[\"'`)\]}>.,;:!?#%&*$]+$", "")


def candidates(docs: DataFrame, key: str = "doc_id", path: str = "source") -> DataFrame:
    """(key, place, value, path, before2, before, after): place is the value's word number in the text.

    The neighbours are the parts next to the value, whether spaces stand between them or not.
    """
    split = docs.select(F.col(key), F.col(path).alias("path"), words(F.col("text")).alias("_words"))

    def may_hold(word: Column, i: Column) -> Column:
        last = F.get("_words", i - 1)
        return ((F.length(word) >= MIN_LENGTH) | F.contains(word, F.lit("=")) | F.contains(word, F.lit(":"))
                | F.coalesce(F.endswith(last, F.lit("=")) | F.endswith(last, F.lit(":")) | F.endswith(last, F.lit("=>"))
                             | F.lower(last).isin(*KEYWORDS), F.lit(False)))

    def word(step: int) -> Column:
        return F.get("_words", F.col("place") + step)

    def parts(*columns: Column) -> Column:
        return F.regexp_extract_all(F.concat_ws(" ", *columns), F.lit(PART), F.lit(0))

    def near(step: int) -> Column:
        return F.lower(F.get("_parts", F.col("_at") + step))

    places = F.filter(F.transform("_words", lambda w, i: F.when(may_hold(w, i), i)), lambda i: i.isNotNull())
    found = split.withColumn("place", F.explode(places)).select(
        key, "path", "place", parts(word(-3), word(-2), word(-1), word(0), word(1)).alias("_parts"),
        F.size(parts(word(-3), word(-2), word(-1))).alias("_from"),
        F.size(parts(word(-3), word(-2), word(-1), word(0))).alias("_to"))
    own = F.filter(F.transform("_parts", lambda _, i: i), lambda i: (i >= F.col("_from")) & (i < F.col("_to")))
    values = found.withColumn("_at", F.explode(own)).select(
        key, "place", _bare(F.get("_parts", F.col("_at"))).alias("value"), "path",
        near(-2).alias("before2"), near(-1).alias("before"), near(1).alias("after"))
    assigned = F.col("before").rlike("^[=:]+>?$") & F.col("before2").rlike(f"{KEYWORD}$")
    follows = F.col("before").rlike(f"{KEYWORD}$") & F.col("value").rlike("[0-9]")
    in_address = (F.col("before") == ":") & (F.col("after") == "@")
    host = F.col("before").eqNullSafe("@")  # of a mail or web address
    long = (F.length("value") >= MIN_LENGTH) & F.col("value").rlike(CANDIDATE) & ~host
    return values.filter(long | (F.length("value") >= MIN_NAMED_LENGTH) & F.coalesce(assigned | follows | in_address, F.lit(False)))


def common_words(docs: DataFrame, n: int = DICTIONARY_WORDS) -> list[str]:
    """The n words of three letters or more that most documents contain."""
    found = F.array_distinct(F.split(F.lower(F.coalesce("text", F.lit(""))), r"[^\p{L}]+"))
    counts = docs.select(F.explode(found).alias("word")).filter(F.length("word") >= 3).groupBy("word").count()
    return [row.word for row in counts.orderBy(F.desc("count"), "word").limit(n).collect()]


def measured(findings: DataFrame, dictionary: list[str]) -> DataFrame:
    """findings with the measures of value and without NULLs in its context."""
    value = F.coalesce("value", F.lit(""))
    size = F.greatest(F.length(value), F.lit(1))
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(F.regexp_replace(
        value, r"[0-9]+", "9"), r"\p{Ll}+", "a"), r"\p{Lu}+", "A"), r"[^9aA]+", "-")
    known = "(?i)" + "|".join(sorted(dictionary, key=lambda w: (-len(w), w))) if dictionary else r"\z"
    return findings.withColumns({
        "length": F.length(value).cast("double"),
        "transitions": (F.length(kinds) - 1) / size,
        "digits": F.length(F.regexp_replace(value, "[^0-9]", "")) / size,
        "dictionary": 1 - F.length(F.regexp_replace(value, known, "")) / size,
        **{name: F.coalesce(F.col(name).cast("string"), F.lit("")) for name in CONTEXT},
    })


def train(findings: DataFrame, dictionary: list[str], seed: int = 7, max_findings: int = MAX_FINDINGS) -> PipelineModel:
    """A forest from labelled findings: value, path, before2, before, after and label (1: a secret).

    Uses at most max_findings of them, chosen by hash, so that training stays small however many there are.
    """
    chosen = measured(findings.filter("label IS NOT NULL"), dictionary).orderBy(
        F.xxhash64("value", "before", "after")).limit(max_findings).withColumn("label", F.col("label").cast("double"))
    return Pipeline(stages=[
        FeatureHasher(inputCols=CONTEXT, outputCol="context", numFeatures=256),
        VectorAssembler(inputCols=[*MEASURES, "context"], outputCol="features"),
        RandomForestClassifier(numTrees=40, maxDepth=10, featureSubsetStrategy="onethird", seed=seed),
    ]).fit(chosen)


def score(findings: DataFrame, dictionary: list[str], forest: PipelineModel) -> DataFrame:
    """findings with probability, the forest's vote for a secret."""
    judged = forest.transform(measured(findings, dictionary))
    return judged.withColumn("probability", F.get(vector_to_array("probability"), F.lit(1))).drop(
        *MEASURES, "context", "features", "rawPrediction", "prediction")


def find_secrets(docs: DataFrame, labelled: DataFrame, key: str = "doc_id", path: str = "source",
                 threshold: float = 0.5) -> DataFrame:
    """The candidates of docs that a forest trained on labelled findings takes for secrets."""
    dictionary = common_words(docs)
    forest = train(labelled, dictionary)
    return score(candidates(docs, key, path), dictionary, forest).filter(F.col("probability") >= threshold)
