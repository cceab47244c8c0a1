"""Judge web addresses by host and path: rules first, then a model.

The model is a logistic regression on hashed character n-grams of host and path, fitted to
a small table of labelled addresses.  Rules name a host and the beginning of a path, and
hold for the host and all its subdomains.

Defined results: host and path of an address that is null or has no ``://`` are empty, and
no rule fits them; they are judged by the model like any other.  Rows that repeat an
address get the same verdict.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAMS = (3, 4, 5)
FEATURES = 1 << 18
REGULARIZATION = 0.01
#: An address with at least this probability of being unwanted is blocked.
BLOCK_FROM = 0.5


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of an address."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, ascii_uppercase, ascii_lowercase), path


def _grams(text: Column, mark: str) -> Column:
    """Character n-grams of ``text``, which ``mark`` tells from those of the other part."""
    framed = F.concat(F.lit("^"), text, F.lit("$"))
    of_size = [
        F.when(F.length(framed) >= n, F.transform(F.sequence(F.lit(1), F.greatest(F.length(framed) - (n - 1), F.lit(1))), lambda i, n=n: F.concat(F.lit(mark), F.substring(framed, i, F.lit(n)))))
        .otherwise(F.array().cast("array<string>"))
        for n in GRAMS
    ]
    return F.concat(*of_size)


def _with_grams(urls: DataFrame, host: Column, path: Column) -> DataFrame:
    """Numbers in paths are all alike to the model."""
    return urls.withColumn("__grams", F.concat(_grams(host, "h"), _grams(F.regexp_replace(path, "[0-9]+", "0"), "p")))


def fit_url_model(labelled: DataFrame, *, url: str = "url", blocked: str = "blocked") -> PipelineModel:
    """Fit the model to addresses labelled 1 (unwanted) or 0; rows without a label are left out."""
    rows = labelled.select(F.col(url).alias("url"), F.col(blocked).cast("double").alias("__label")).where("__label is not null")
    stages = [
        HashingTF(inputCol="__grams", outputCol="__features", numFeatures=FEATURES, binary=True),
        LogisticRegression(featuresCol="__features", labelCol="__label", probabilityCol="__probability", rawPredictionCol="__raw", predictionCol="__prediction", regParam=REGULARIZATION),
    ]
    return Pipeline(stages=stages).fit(_with_grams(rows, *url_parts(F.col("url"))).coalesce(1))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (``host/path`` -> verdict) that fits, or null.

    A rule fits its host and all subdomains if the path begins with the rule's.
    """
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        its_host, slash, its_path = rule.partition("/")
        fits.append(F.when(F.endswith(F.concat(F.lit("."), host), F.lit("." + its_host)) & F.startswith(path, F.lit(slash + its_path)), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def judge_urls(pages: DataFrame, model: PipelineModel, rules: dict[str, str], *, key: str = "page_id", url: str = "url") -> DataFrame:
    """``key``, ``host``, ``path``, the ``rule`` that decides (or null), ``verdict`` and the model's ``block_probability``."""
    host, path = url_parts(F.col(url))
    parts = pages.select(F.col(key), host.alias("host"), path.alias("path"))
    judged = model.transform(_with_grams(parts, F.col("host"), F.col("path")))
    verdicts = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]) if rules else F.lit(None)
    by_model = F.when(F.col("block_probability") >= BLOCK_FROM, "block").otherwise("allow")
    ruled = F.coalesce(F.element_at(verdicts, F.col("rule")), by_model) if rules else by_model
    return (
        judged.select(key, "host", "path", fitting_rule(F.col("host"), F.col("path"), rules).alias("rule"), vector_to_array("__probability")[1].alias("block_probability"))
        .select(key, "host", "path", "rule", ruled.alias("verdict"), "block_probability")
    )
