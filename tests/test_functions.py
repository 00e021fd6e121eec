import pytest

from sightline.functions import count_label, decimal_text_id, instant, is_json_object, midnight, percent_label


@pytest.mark.parametrize("value", [66.665, 0.125, 33.335, 12.5, 100.0, 0.005, 1 / 3 * 100])
def test_percent_label_matches_correct_rounding(spark, value):
    df = spark.createDataFrame([(value,)], "p double")
    assert df.select(percent_label("p")).first()[0] == format(value, ".2f") + "%"


def test_decimal_text_ids(spark):
    df = spark.createDataFrame([("47219",), ("47219.0",), ("0",), (None,)], "t string")
    assert [r[0] for r in df.select(decimal_text_id("t")).collect()] == [47219, 47219, 0, None]


def test_instants_compare_across_offsets(spark):
    df = spark.createDataFrame([("2025-06-26T23:10:00-10:00", "2025-06-27T08:00:00+12:00")], "a string, b string")
    assert df.select(instant("a") > instant("b")).first()[0] is True
    bad = spark.createDataFrame([("2025-06-26 23:10:00",), ("yesterday",)], "a string")
    assert [r[0] for r in bad.select(instant("a")).collect()] == [None, None]


def test_count_and_one_decimal_labels(spark):
    df = spark.createDataFrame([(1234567, 94.117647)], "n bigint, p double")
    row = df.select(count_label("n"), percent_label("p", 1)).first()
    assert (row[0], row[1]) == ("1,234,567", "94.1%")


def test_union_batches_keeps_repeats(spark):
    from sightline.operators.loads import union_batches

    a = spark.createDataFrame([(1, "x")], "id bigint, v string")
    b = spark.createDataFrame([(1, "x", 2)], "id bigint, v string, line_no int")
    assert union_batches(a, b, a).count() == 3


def _one(spark, expression, text):
    return spark.createDataFrame([(text,)], "t string").select(expression("t").alias("v")).first().v


@pytest.mark.parametrize("text, want", [("47219", 47219), ("47219.0", 47219), ("-3", -3), (None, None)])
def test_ids_from_decimal_text(spark, text, want):
    assert _one(spark, decimal_text_id, text) == want


@pytest.mark.parametrize("text", ["47219.5", "1e3", "12a", ""])
def test_other_text_is_no_id(spark, text):
    with pytest.raises(Exception, match="not a whole id"):
        _one(spark, decimal_text_id, text)


@pytest.mark.parametrize("text", ["2023", "2023-05", "2023-05-01T10:30:00", "2023-02-30"])
def test_partial_or_timed_dates_raise(spark, text):
    with pytest.raises(Exception, match="CAST_INVALID_INPUT|CANNOT_PARSE|DATETIME|parse"):
        _one(spark, midnight, text)


def test_short_offsets_are_instants(spark):
    short = _one(spark, instant, "2024-01-01T12:00:00+12")
    assert short is not None and short == _one(spark, instant, "2024-01-01T12:00:00+12:00")


@pytest.mark.parametrize(
    "text, want",
    [('{"id": 1}', True), ('{}', True), ('{"id":1} trailing', False), ('{"id":1}{"id":2}', False), ("{'id':1}", False), ("[1]", False), ("1", False), ('{"id":', False)],
)
def test_only_whole_json_objects_count(spark, text, want):
    assert _one(spark, is_json_object, text) is want
