"""Transaction values that try to pass for one JSON object. All are made up."""

import pytest

from keyline.functions.transactions import with_parsed_transaction

GOOD = '{"name":"a","amount":5,"time":"2024-03-01T00:00:00Z"'


@pytest.mark.parametrize(("value", "reason"), [
    (GOOD + "}", None),
    (GOOD + ',"memo":[{"x":[{}],"y":1}]}', None),
    (GOOD + '}],"x":[1', "malformed_json"),
    (GOOD + '} ] , "v":[' + GOOD + "}", "malformed_json"),
    (GOOD + '}],"_after_value":1,"v":[' + GOOD + "}", "malformed_json"),
    (GOOD + "}," + GOOD + "}", "malformed_json"),
    (GOOD, "malformed_json"),
    ("[" + GOOD + "}]", "malformed_json"),
])
def test_only_single_objects_are_accepted(spark, value, reason):
    rows = with_parsed_transaction(spark.createDataFrame([("k", value)], "key string, value string"))
    assert rows.first().reason == reason


def test_fields_are_read_in_compiled_code(spark):
    """Spark interprets lambda functions, which takes about twice as long."""
    rows = with_parsed_transaction(spark.createDataFrame([("k", GOOD + "}")], "key string, value string"))
    assert "lambda" not in rows._jdf.queryExecution().optimizedPlan().toString()
