"""Operators on small inputs built here, with answers worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tracelens.operators import bags, conflicts, duplicates, impute, records, text
from tracelens.operators.metrics import classification_metrics, misclassification_rate
from tracelens.operators.sampling import keyed_split, with_draw
from tracelens.operators.schema import TypeClashError, drop_index_column, label_first, merge_by_name, pad_columns
from tracelens.plans.cars import pair_product
from tracelens.sources.csv import read_csv_layout, write_csv_folder

LAYOUT_1 = '"",a,b,response\n1,1,10,1\n2,2,,1\n3,2,,1\n'
LAYOUT_2 = '"",c,a,response\n1,0.5,4,1\n2,,1,1\n'
LAYOUT_3 = '"",response,b,a,c\n1,0,10,1,\n2,0,15,7,2.0\n'


@pytest.fixture(scope="module")
def small_traces(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("traces")
    frames = []
    for i, body in enumerate((LAYOUT_1, LAYOUT_2, LAYOUT_3)):
        path = folder / f"export{i}.csv"
        path.write_text(body)
        frames.append((f"export{i}", drop_index_column(read_csv_layout(spark, str(path)))))
    return merge_by_name(frames)


def test_merge_by_name_orders_widens_and_pads(small_traces):
    assert small_traces.columns == ["a", "b", "response", "c"]
    types = dict(small_traces.dtypes)
    assert types == {"a": "int", "b": "int", "response": "int", "c": "double"}
    assert small_traces.count() == 7


def test_merge_reports_type_clash(spark):
    left = spark.createDataFrame([(1,)], "x int")
    right = spark.createDataFrame([("one",)], "x string")
    with pytest.raises(TypeClashError, match="x: int in left, string in right"):
        merge_by_name([("left", left), ("right", right)])


def test_pad_and_label_first(spark):
    df = spark.createDataFrame([(1, 2)], "a int, response int")
    schema = StructType([StructField("a", LongType()), StructField("z", StringType())])
    padded = pad_columns(df, schema)
    assert padded.columns == ["a", "response", "z"] and padded.first()["z"] is None
    assert label_first(padded).columns == ["response", "a", "z"]


def test_column_means_and_mean_fill(small_traces):
    means = {r["column_name"]: r["mean"] for r in impute.column_means(small_traces, ["a", "b", "c"]).collect()}
    assert means["a"] == pytest.approx(18 / 7)
    assert means["b"] == pytest.approx(35 / 3)
    assert means["c"] == pytest.approx(1.25)
    filled = impute.fill_mean(small_traces, ["a", "b", "c"])
    assert sorted(r["b"] for r in filled.collect()) == [10, 10, 11, 11, 11, 11, 15]
    assert sorted(r["c"] for r in filled.collect()).count(1.25) == 5


def test_mean_truncates_toward_zero_and_treats_nan_as_missing(spark):
    df = spark.createDataFrame([(-2, float("nan")), (-3, 1.0), (None, None)], "i int, d double")
    fills = impute.mean_fill_values(df, ["i", "d"])
    assert fills == {"i": -2, "d": 1.0}
    empty = spark.createDataFrame([(None,)], "i int")
    assert impute.mean_fill_values(empty, ["i"]) == {"i": 0}


def test_zero_fill_keeps_label(spark):
    df = spark.createDataFrame([(None, float("nan"), None)], "i int, d double, response int")
    row = impute.fill_zero(df, ["i", "d"]).first()
    assert (row["i"], row["d"], row["response"]) == (0, 0.0, None)
    with pytest.raises(ValueError):
        impute.fill(df, ["i"], mode="median")


def test_duplicate_reports(small_traces):
    filled = impute.fill_zero(small_traces, ["a", "b", "c"])
    lists = {(r["a"], r["b"], r["c"]): r["labels"] for r in
             duplicates.duplicate_label_lists(filled, ["a", "b", "c"]).collect()}
    assert lists == {(1, 10, 0.0): [0, 1], (2, 0, 0.0): [1, 1]}
    assert duplicates.unique_groups(filled, ["a", "b", "c"]).count() == 3
    patterns = {r["pattern"]: (r["groups"], r["rows"]) for r in
                duplicates.duplicate_label_patterns(filled, ["a", "b", "c"]).collect()}
    assert patterns == {"mixed": (1, 2), "normal": (1, 2)}


def test_conflict_resolution(small_traces):
    filled = impute.fill_zero(small_traces, ["a", "b", "c"])
    resolved = conflicts.resolve_label_conflicts(filled, ["a", "b", "c"])
    rows = resolved.collect()
    assert len(rows) == 7
    zeros = [(r["a"], r["b"], r["c"]) for r in rows if r["response"] == 0]
    assert zeros == [(7, 15, 2.0)]
    assert sum(r["changed"] for r in rows) == 1
    again = conflicts.resolve_label_conflicts(resolved.drop("changed"), ["a", "b", "c"])
    assert again.where(F.col("changed")).count() == 0


def test_null_features_are_a_group_of_their_own(spark):
    rows = [(None, 0), (None, 1), (1, 0), (1, None), (2, 0), (2, 1), (2, None)]
    df = spark.createDataFrame(rows, "a int, response int")
    got = conflicts.resolve_label_conflicts(df, ["a"])
    assert sorted(got.collect(), key=repr) == sorted(
        [(None, 1, True), (None, 1, False), (1, 0, False), (1, None, False), (2, 1, True), (2, 1, False), (2, None, False)], key=repr)


def bag(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "entry_id int, word string")


def test_bag_operators(spark):
    left = bag(spark, ["x", "x", "y", "y", "z", None])
    right = bag(spark, ["x", "w", None])
    distinct = [r["word"] for r in bags.distinct_values(left, "word").collect()]
    assert len(distinct) == 4 and set(distinct) == {"x", "y", "z", None}
    assert bags.union_all(left, right).count() == 9
    assert {r["word"] for r in bags.intersection(bags.value_counts(left, right, "word"), "word").collect()} == {None, "x"}
    assert sorted(r["word"] for r in bags.subtract(left, right, "word").collect()) == ["y", "y", "z"]
    assert pair_product(left, right).count() == 18
    sizes = bags.set_sizes(bags.value_counts(left, right, "word")).first().asDict()
    assert sizes == {"distinct_a": 4, "union_all": 9, "intersection": 2, "subtract": 3, "cross_pairs": 18}


def test_heavy_hitters(spark):
    df = spark.createDataFrame([("a", "w" if i < 50 else f"u{i}") for i in range(1000)] + [("a", None)],
                               "side string, word string")
    heavy = bags.heavy_hitters(df, "side", "word", 0.01).collect()
    assert [(r["word"], r["approx_count"]) for r in heavy] == [("w", 50)]


def test_tokens_keep_empty_and_words_drop_them(spark):
    lines = spark.createDataFrame([(1, "a  b "), (2, "")], "line_no int, line string")
    toks = [(r["line_no"], r["pos"], r["token"]) for r in text.tokens(lines).orderBy("line_no", "pos").collect()]
    assert toks == [(1, 0, "a"), (1, 1, ""), (1, 2, "b"), (1, 3, ""), (2, 0, "")]
    counts = {r["word"]: r["count"] for r in text.word_counts(lines).collect()}
    assert counts == {"a": 1, "b": 1}


def test_drop_every_header_line(spark):
    lines = spark.createDataFrame([(1, "h"), (2, "1"), (3, "h"), (4, "2")], "line_no int, line string")
    assert sorted(r["line"] for r in text.drop_lines_equal_to_first(lines).collect()) == ["1", "2"]


def test_labelled_points(spark):
    lines = spark.createDataFrame([(1, "1 0 2.5"), (2, "1 0 "), (3, "0 x 1")], "line_no int, line string")
    parsed, rejected = records.labelled_points(lines, 2)
    assert [(r["label"], r["features"]) for r in parsed.collect()] == [(1.0, [0.0, 2.5])]
    assert {r["line_no"]: r["reason"] for r in rejected.collect()} == {2: "not_numeric", 3: "not_numeric"}


def test_libsvm_pairs_skip_blank_and_comments(spark):
    lines = spark.createDataFrame([(1, "1 3:2 10:1"), (2, ""), (3, "# note"), (4, "0")], "line_no int, line string")
    pairs, labels, rejected = records.libsvm_pairs(lines)
    assert sorted((r["line_no"], r["index"], r["value"]) for r in pairs.collect()) == [(1, 2, 2.0), (1, 9, 1.0)]
    assert labels.count() == 2 and rejected.count() == 0
    vec = records.libsvm_vectors(lines, 12).orderBy("line_no").collect()
    assert vec[0]["features"].toArray().tolist()[2] == 2.0 and vec[1]["features"].numNonzeros() == 0


def test_metrics_follow_the_stated_definitions(spark):
    # 3 TP, 1 FP, 2 FN, 4 TN.
    pairs = [(1.0, 1.0)] * 3 + [(0.0, 1.0)] + [(1.0, 0.0)] * 2 + [(0.0, 0.0)] * 4
    df = spark.createDataFrame(pairs, "label double, prediction double")
    m = classification_metrics(df).first().asDict()
    assert m == {"tp": 3, "fp": 1, "fn": 2, "tn": 4, "accuracy": 70.0, "precision": 75.0, "recall": 60.0}
    assert misclassification_rate(df).first()["training_error"] == pytest.approx(0.3)
    none_positive = spark.createDataFrame([(1.0, 0.0), (0.0, 0.0)], "label double, prediction double")
    assert classification_metrics(none_positive).first()["precision"] is None


def test_keyed_split_ignores_partitioning(spark):
    df = spark.range(2000).withColumnRenamed("id", "k")
    a = with_draw(df.repartition(2), ["k"]).collect()
    b = with_draw(df.repartition(7), ["k"]).collect()
    assert sorted(a) == sorted(b)
    train, test = keyed_split(df, ["k"], 0.7)
    assert train.count() + test.count() == 2000
    assert train.join(test, "k").count() == 0
    assert 1250 < train.count() < 1550


def test_csv_folder_round_trip_and_refusal(spark, tmp_path):
    df = spark.createDataFrame([(1, None, [1, 2]), (2, "b", [])], "i int, s string, a array<int>")
    target = str(tmp_path / "out")
    write_csv_folder(df, target)
    back = spark.read.csv(target, header=True, schema="i int, s string, a string")
    assert sorted(back.collect()) == [(1, None, "[1,2]"), (2, "b", "[]")]
    with pytest.raises(Exception):
        write_csv_folder(df, target)


def test_text_libsvm_and_literal_sources(spark, tmp_path):
    from tracelens.sources.libsvm import read_libsvm
    from tracelens.sources.local import from_values
    from tracelens.sources.text import read_text_lines

    text_file = tmp_path / "input.txt"
    text_file.write_text("first line\nsecond line \n")
    lines = read_text_lines(spark, f"file://{text_file}").orderBy("line_no").collect()
    assert [r["line"] for r in lines] == ["first line", "second line "]

    svm_file = tmp_path / "points.txt"
    svm_file.write_text("1 1:0.5 3:2\n0 2:1\n")
    points = read_libsvm(spark, str(svm_file), 4).collect()
    assert sorted((r["label"], r["features"].toArray().tolist()) for r in points) == \
        [(0.0, [0.0, 1.0, 0.0, 0.0]), (1.0, [0.5, 0.0, 2.0, 0.0])]

    numbers = from_values(spark, [1, 2, 3, 4], "value bigint")
    assert numbers.agg(F.sum("value")).first()[0] == 10
