"""Jobs over raw house-sale lines (``house_sale_lines``: line_no, line).

Lines are split on every comma, quotes are not interpreted (a quoted street
holding a comma shifts the later fields, and such lines then usually fail
the numeric check), and every line equal to the header (the first line) is
dropped wherever it recurs. Price is the label; baths, beds and sqft are the
features, and the models have no intercept.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from tracelens.operators import records, text
from tracelens.operators.models import (LinearWeights, fit_least_squares, gradient_descent_least_squares,
                                        score_linear, weights_of)
from tracelens.operators.sampling import with_draw
from tracelens.session import new_job_folder
from tracelens.sources.tables import read_table

TABLE = "house_sale_lines"
# Field positions of the columns that matter.
FIELDS = {"street": 0, "city": 1, "zip": 2, "beds": 4, "baths": 5, "sqft": 6, "price": 9}
FEATURES = ["baths", "beds", "sqft"]
LABEL = "price"
SEED = 1234


def parse_house_sales(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(parsed, rejected)``: named string fields of data lines; lines with fewer
    than 10 fields rejected."""
    data = text.drop_lines_equal_to_first(lines)
    return records.named_fields(data, FIELDS, min_fields=10)


def house_sales_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed, _ = parse_house_sales(read_table(spark, data_dir, TABLE))
    return parsed


def house_sales_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines the model cannot use, with the reason: 'field_count' (fewer than 10
    fields) or 'not_numeric' (price, baths, beds or sqft not a decimal)."""
    lines = read_table(spark, data_dir, TABLE)
    parsed, short = parse_house_sales(lines)
    _, bad_numbers = records.decimal_columns(parsed.select("line_no", LABEL, *FEATURES), [LABEL, *FEATURES])
    with_text = bad_numbers.join(lines.select("line_no", "line"), "line_no").select("line_no", "line", "reason")
    return short.unionByName(with_text)


def house_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed examples (line_no, city, price, baths, beds, sqft) with the keyed 80/20 flag."""
    parsed, _ = parse_house_sales(read_table(spark, data_dir, TABLE))
    typed, _ = records.decimal_columns(parsed.select("line_no", "city", LABEL, *FEATURES), [LABEL, *FEATURES])
    drawn = with_draw(typed, ["line_no"], SEED)
    return drawn.select("line_no", F.trim("city").alias("city"), LABEL, *FEATURES, (F.col("u") < 0.8).alias("is_train"))


def fit_house_weights(examples: DataFrame) -> tuple[LinearWeights, int]:
    train = examples.where(F.col("is_train"))
    model = fit_least_squares(train, FEATURES, LABEL, fit_intercept=False)
    return weights_of(model, FEATURES), model.summary.numInstances


def house_price_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares weights of price on baths, beds, sqft (no intercept), plus the
    training row count as term 'training_rows'."""
    weights, n = fit_house_weights(house_examples(spark, data_dir))
    rows = [(f, float(w)) for f, w in zip(weights.features, weights.weights)] + [("training_rows", float(n))]
    schema = StructType([StructField("term", StringType(), False), StructField("weight", DoubleType(), True)])
    return spark.createDataFrame(rows, schema)


def house_price_regression(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Test lines with their price and the least-squares prediction; the three
    weights are written to ``<folder>/weights``."""
    examples = house_examples(spark, data_dir)
    weights, _ = fit_house_weights(examples)
    weights.table(spark, intercept_term=None).write.parquet(f"{folder or new_job_folder(spark, 'house_prices')}/weights")
    return score_linear(examples.where(~F.col("is_train")), weights).select("line_no", LABEL, "prediction")


def house_price_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the least-squares model on the test sales: one row over all of
    them (scope 'all') and one per city (scope 'city').

    ``bias`` is the mean of prediction minus price. ``r2`` compares the squared
    errors with those of the row's own mean price, and is null if its prices
    are all equal.
    """
    examples = house_examples(spark, data_dir)
    weights, _ = fit_house_weights(examples)
    test = score_linear(examples.where(~F.col("is_train")), weights)
    error, price = F.col("prediction") - F.col(LABEL), F.col(LABEL)
    spread = F.when(F.min(price) < F.max(price), F.var_pop(price))
    measures = [F.count(F.lit(1)).alias("sales"), F.sqrt(F.avg(error * error)).alias("rmse"),
                F.avg(F.abs(error)).alias("mae"), F.avg(error).alias("bias"),
                (F.lit(1.0) - F.try_divide(F.avg(error * error), spread)).alias("r2")]
    names = ["sales", "rmse", "mae", "bias", "r2"]
    overall = test.agg(*measures).select(F.lit("all").alias("scope"), F.lit(None).cast("string").alias("city"), *names)
    return overall.unionByName(test.groupBy("city").agg(*measures).select(F.lit("city").alias("scope"), "city", *names))


def house_price_iterative_fit(spark: SparkSession, data_dir: str, iterations: int = 10,
                              step: float = 0.2) -> DataFrame:
    """Plain gradient descent on the training sales (step/sqrt(i), no intercept),
    one row per iteration with the weights reached. Unscaled square footage
    makes a step of 0.2 diverge; the exact least-squares weights are
    ``house_price_weights``."""
    examples = house_examples(spark, data_dir).where(F.col("is_train")) \
        .select(LABEL, *FEATURES).persist(StorageLevel.MEMORY_AND_DISK)
    history = gradient_descent_least_squares(examples, FEATURES, LABEL, iterations=iterations, step=step)
    examples.unpersist()
    rows = [(i + 1, *[float(w) for w in h.weights]) for i, h in enumerate(history)]
    schema = StructType([StructField("iteration", IntegerType(), False)] +
                        [StructField(f"w_{f}", DoubleType(), True) for f in FEATURES])
    return spark.createDataFrame(rows, schema)
