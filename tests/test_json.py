"""Tests for strict JSON, record validation and schema inference. Corrupt inputs are synthetic."""

import json
from collections import defaultdict
from random import Random

import pytest
from pyspark.sql.functions import col

from beltline.changes.envelopes import screen_changes
from beltline.changes.schemas import infer_seed_schema, get_seed_record_type
from beltline.operators.strict_json import decode_utf8
from beltline.operators.validation import enforce_contract
from beltline.plans import changes
from tests.builders import envelope, history_row, message, record, upload
from tests.support import assert_same_rows

EDGE_CASE_TEXTS = [
    *(
        "",
        " ",
        "null",
        "1",
        '""',
        "{}",
        "[]",
        "[{}]",
        "[{},{}]",
        "[null]",
        "[[]]",
        " {} \n",
    ),
    *(
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{}]}",
        '{}],"x":[1',
        "[]]",
        "[],[]",
        "[{}]]}",
        "[{},]",
    ),
    *(
        "{'a':1}",
        '{"a":NaN}',
        '{"a":01}',
        '{"a":1,}',
        "{a:1}",
        '{"a":1 /**/}',
        '{"a":+1}',
    ),
    *('{"a":"\t"}', '{"a":"\\q"}', "﻿{}", "{}\x00", '{"payload":{"op":"c" "ts_ms":1}}'),
]


def parse_strict_json(value: bytes | None) -> object:
    """Parse ``value`` as a single strict JSON value, returning None if it is invalid."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads((value or b"").decode(), parse_constant=reject_constant)
    except ValueError:
        return None


def generate_mutations(text: bytes, count: int) -> list[bytes]:
    """Return ``count`` copies of ``text`` with bytes randomly deleted, replaced or inserted."""
    rng = Random(5)
    replacements = [
        b"",
        b"\xff",
        b"\xc3",
        *(bytes([byte]) for byte in b'{}[]",:\\ 0.e-'),
    ]

    def mutate():
        start = rng.randrange(len(text) + 1)
        return (
            text[:start] + rng.choice(replacements) + text[start + rng.randint(0, 2) :]
        )

    return [mutate() for _ in range(count)]


def test_message_is_readable_iff_single_strict_json_object(world_of):
    original = envelope(
        record(Planet="é", producers="7"), source={"pos": [1, {"a": -2.5e3}]}
    )
    values = [text.encode() for text in EDGE_CASE_TEXTS] + generate_mutations(
        original, 4000
    )
    world = world_of(
        change_events=[message(n, value) for n, value in enumerate(values)]
    )
    expected = [
        (n,)
        for n, value in enumerate(values)
        if isinstance(parse_strict_json(value), dict)
    ]
    readable_df = world.run(changes.decode_envelopes).filter("status = 'readable'")
    assert_same_rows(readable_df.select("msg_offset"), expected)
    assert_inferred_schema(world)


def test_body_is_readable_iff_single_strict_json_array_of_objects(world_of):
    original = json.dumps([record(), {"producers": [1.5]}, {}]).encode()
    bodies = EDGE_CASE_TEXTS + [
        text.decode(errors="replace") for text in generate_mutations(original, 4000)
    ]
    world = world_of(
        snapshot_exports=[upload(n, body) for n, body in enumerate(bodies)]
    )
    parsed = [parse_strict_json(body.encode()) for body in bodies]
    expected = [
        (export_id, len(items))
        for export_id, items in enumerate(parsed)
        if isinstance(items, list) and all(isinstance(item, dict) for item in items)
    ]
    readable_df = world.run(changes.export_upload_audit).filter("status = 'readable'")
    assert_same_rows(readable_df.select("export_id", "records"), expected)


def test_decode_utf8_matches_python(spark):
    rng = Random(3)
    alphabet = b"a%\x00\x7f\x80\x9f\xa0\xbd\xbf\xc0\xc2\xe0\xed\xef\xf0\xf4\x90\xff"
    values = {bytes(rng.choices(alphabet, k=rng.randint(0, 4))) for _ in range(20_000)}
    df = spark.createDataFrame(
        [(value,) for value in values | {"�".encode()}], "raw binary"
    )
    for raw, text in df.select("raw", decode_utf8("raw")).collect():
        lossy = raw.decode(errors="replace")
        assert text == (lossy if lossy.encode() == raw else None)


def test_quarantine_reports_first_validation_error(world_of):
    cases = [
        (None, "tombstone", None),
        (envelope(record())[:-1], "malformed", None),
        (json.dumps({"after": record()}).encode(), "no_payload", None),
        (envelope(None, "d", before=record()), "no_after", None),
        (envelope(json.dumps(record())), "no_after", None),
        (envelope(record(Planet=None, Product="x" * 41)), "missing_value", "Planet"),
        (envelope(record(Star=" " * 41, producers="1")), "too_long", "Star"),
        (envelope(record(consumers=1.0, event_time="1")), "bad_number", "consumers"),
        (envelope(record(producers=2**31)), "bad_number", "producers"),
        (envelope(record(game_time_elapsed="5")), "bad_number", "game_time_elapsed"),
        (
            envelope(
                record(Product="😀" * 40, Planet="", extra=[], producers=-(2**31))
            ),
            None,
            None,
        ),
    ]
    world = world_of(
        change_events=[message(n, case[0]) for n, case in enumerate(cases)]
    )
    expected = [
        (0, n, reason, field, value)
        for n, (value, reason, field) in enumerate(cases)
        if reason
    ]
    assert_same_rows(world.run(changes.cdc_quarantine), expected)


def test_typed_rows_use_the_same_validation_rules(world_of):
    rows = [history_row(), history_row(Planet=None), history_row(Star="x" * 41)]
    history = world_of(metric_history=[*rows, history_row(producers=2)]).tables[
        "metric_history"
    ]
    widened_df = history.withColumn(
        "producers", col("producers").cast("bigint") * 2**30
    )
    assert_same_rows(
        enforce_contract(widened_df).select("reason", "field_name"),
        [
            (None, None),
            ("missing_value", "Planet"),
            ("too_long", "Star"),
            ("bad_number", "producers"),
        ],
    )


def field_types(documents):
    def infer_type(value):
        if type(value) is int and -(2**63) <= value < 2**63:
            return "bigint"
        type_names = {dict: "struct", list: "array", bool: "boolean", str: "string"}
        return type_names.get(type(value), "double")

    def merge_types(path):
        candidates = (
            path_types[path] - {"bigint"}
            if "double" in path_types[path]
            else path_types[path]
        )
        return min(candidates) if len(candidates) == 1 else "string"

    path_types, path_chains = defaultdict(set), set()
    stack = [(document, ("",)) for document in documents]
    while stack:
        value, chain = stack.pop()
        path_chains.add(chain)
        if value is not None:
            path_types[chain[-1]].add(infer_type(value))
        if isinstance(value, dict):
            stack += [
                (child, (*chain, f"{chain[-1]}.{name}"))
                for name, child in value.items()
            ]
        elif isinstance(value, list):
            stack += [(child, (*chain, f"{chain[-1]}[]")) for child in value]
    schema_paths = {
        chain[-1]
        for chain in path_chains
        if "string" not in map(merge_types, chain[:-1])
    }
    return [(path[1:], merge_types(path)) for path in schema_paths - {""}]


def assert_inferred_schema(world):
    documents = [
        parse_strict_json(row["msg_value"]) for row in world.rows("FROM change_events")
    ]
    expected = field_types(
        [document for document in documents if isinstance(document, dict)]
    )
    assert_same_rows(world.run(changes.envelope_schema_inference), expected)


def test_inferred_schema_matches_python_reference(world):
    assert_inferred_schema(world)


def test_schema_inference_distinguishes_similar_messages(world_of):
    texts = [
        *(
            '{"n":1}',
            '{"n":1.0}',
            '{"big":9223372036854775808}',
            '{"e":1e2}',
            '{"N":true}',
        ),
        *('{"l":[{"a":1}]}', '{"l":[{"a":1},{"A":1}]}', '{"l":[]}', '{"l":[{"a":1}]}'),
        *('{"m":[{"b":1},{"B":1}]}', '{"m":[{"B":1}]}', '{"m":[{"b":1}]}'),
        *(
            '{"mixed":{"deep":{"x":1}}}',
            '{"mixed":[1]}',
            '{"none":null,"o":{},"ll":[[1],[null]]}',
        ),
    ]
    values = [text.encode() for text in texts]
    assert_inferred_schema(
        world_of(change_events=[message(*pair) for pair in enumerate(values)])
    )


def test_inferred_and_declared_schemas_give_same_validation_results(
    spark, awkward, tmp_path
):
    (tmp_path / "sample.json").write_bytes(envelope(record(Star=None)))
    record_type = get_seed_record_type(infer_seed_schema(spark, str(tmp_path)))
    messages = awkward.tables["change_events"]
    assert_same_rows(screen_changes(messages, record_type), screen_changes(messages))


def test_sample_with_null_numeric_field_is_rejected(spark, tmp_path):
    (tmp_path / "sample.json").write_bytes(envelope(record(producers=None)))
    with pytest.raises(ValueError, match="no usable producers"):
        get_seed_record_type(infer_seed_schema(spark, str(tmp_path)))
