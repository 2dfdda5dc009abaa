"""Tests for parsing endpoint responses. The malformed bodies are synthetic."""

from loamlake.operators import payloads
from tests.building import responses


def unpack(spark, bodies) -> list:
    return payloads.unpack(responses(spark, bodies)).orderBy("response_id").collect()


def test_assigns_rejection_reasons(spark):
    unparsable_bodies = [
        " ",
        "<html>",
        '{"name": "Fe',
        "[]",
        '[{"name": "x"}]',
        "null",
        "7",
        '"text"',
        "{'name': 'x'}",
    ]
    unparsable_bodies += [
        '{"name": "x"} more',
        '{"name": "x"}}',
        '{"name": "x"}]}',
        '{"a": 1}, {"a": 2}',
        '{"a": 01}',
    ]
    unparsable_bodies += [
        '{"plant_id":1},{"_end_of_body":""}]} <html>',
        '{"a":1}],"items":[{"plant_id":2}',
    ]
    unparsable_bodies += [
        f'{{"temperature": {number}}}'
        for number in ("+INF", "INF", "+Infinity", "-NaN", "nan", "1NaN")
    ]
    expected = {
        None: "no_body",
        "": "no_body",
        **dict.fromkeys(unparsable_bodies, "unparsable"),
        " {\n} ": "empty_object",
        '{"error": null}': "error_payload",
        '{"plant_id": 3, "\\u0065rror": 0}': "error_payload",
        '{"error":{"a":1,"a":2}}': "error_payload",
        '{"error": NaN}': "error_payload",
        '{"plant_id":1,"botanist":{"name":"a","x":1,"x":2},"temperature":3}': None,
        '{"Error": "x"}': None,
        '{"log": {"error": "x"}, "name": "error"}': None,
        '{"unknown": 1, "unknown": 2}\n': None,
    }
    assert (
        dict(
            zip(expected, (row.reason for row in unpack(spark, expected)), strict=True)
        )
        == expected
    )


def test_nan_and_infinity_parse_as_null_outside_strings(spark):
    body = '{"name": "\\": NaN", "plant_id": -1, "last_watered": NaN, "x": [Infinity], "temperature": -Infinity}'
    [row] = unpack(spark, [body])
    assert (row.reason, row.common_name, row.plant_id) == (None, '": NaN', -1)
    assert (row.last_watered, row.temperature) == (None, None)


def test_error_text_is_set_only_for_string_errors(spark):
    bodies = [
        {"error": 'on "loan"\n'},
        {"error": 404},
        {"error": {"code": "x"}},
        {"error": None},
    ]
    assert [row.error_text for row in unpack(spark, bodies)] == [
        'on "loan"\n',
        None,
        None,
        None,
    ]


def test_flattens_complete_payload(spark):
    payload = {
        "origin_location": {
            "longitude": 12.5,
            "latitude": "-3.25",
            "country": "Utopia",
            "city": " Ayr ",
        },
        "botanist": {"name": "Ada", "email": "ada@glass.example", "phone": "0" * 30},
        "padding": "x" * 50_000,
        "plant_id": 2**53 + 1,
        "name": "Fern 🌿",
        "scientific_name": ["Filix", "Pteris"],
        "soil_moisture": 41,
        "temperature": 0.1,
        "last_watered": "yesterday",
        "recording_taken": "2026-03-10T08:00:00Z",
    }
    row = payloads.filter_accepted(payloads.unpack(responses(spark, [payload]))).first()
    assert row[4:9] == (2**53 + 1, "Fern 🌿", "Filix", 41.0, 0.1)
    assert row[9:14] == (
        "yesterday",
        "2026-03-10T08:00:00Z",
        "Ada",
        "ada@glass.example",
        "0" * 30,
    )
    assert row[14:] == (" Ayr ", "Utopia", -3.25, 12.5)


def test_parses_names_from_arrays_or_strings(spark):
    names = [[], None, "x", ["x", "y"], '["x"]']
    bodies = [
        {"plant_id": 1},
        *({"scientific_name": name, "botanist": {"name": name}} for name in names),
    ]
    rows = unpack(spark, bodies)
    assert [row.scientific_name for row in rows] == ["", "", None, "x", "x", '["x"]']
    assert [row.botanist_name for row in rows] == [None, "", None, "x", "x", '["x"]']


def test_type_mismatch_nulls_only_affected_column(spark):
    bodies = [
        {
            "name": "ok",
            "plant_id": "3",
            "soil_moisture": "41",
            "temperature": True,
            "botanist": "Ada",
        },
        {
            "name": "ok",
            "plant_id": 1.5,
            "soil_moisture": [1],
            "origin_location": {"latitude": "41,25"},
        },
        {
            "name": "ok",
            "plant_id": 10**30,
            "temperature": float("nan"),
            "botanist": None,
            "origin_location": [],
        },
    ]
    for row in unpack(spark, bodies):
        assert (row.reason, row.common_name) == (None, "ok")
        assert (
            row.plant_id,
            row.moisture,
            row.temperature,
            row.botanist_name,
            row.lat,
        ) == (None,) * 5
