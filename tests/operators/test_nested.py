from siftmill.operators.nested import with_parsed_json

SCHEMA = "name STRING, size BIGINT, parts ARRAY<STRUCT<size: STRING, count: BIGINT>>"

VALID_JSON = [
    "{}",
    ' {\n "name" : "x" , "size" : 1 }\n',
    '{"name": null, "size": null, "parts": null}',
    '{"parts": [null, {}, {"size": "XL", "count": 2}]}',
    '{"extra": {"name": 5}, "more": [1.5, true]}',
    '{"name": "holds \\"name\\": 5 at 10:30"}',
    '{"_is_end": "no", "_pair": 1, "_unreadable": 2}',
]

# Synthetic payloads that are deliberately malformed or violate the schema.
INVALID = [
    None,
    "",
    "null",
    "[{}]",
    '{"name": "x"',
    '{"name": "x"} trailing',
    "{} {}",
    "{}, {}",
    '{},{"_is_end":true}]} junk',
    '{}],"_pair":[{}',
    '{}], "other": [1',
    "{'name': 'x'}",
    '{"name": "x",}',
    '{"extra": NaN}',
    '{"name": 5}',
    '{"name" : true}',
    '{"n' + "\\" + 'u0061me": []}',
    '{"size": "1"}',
    '{"size": 1.5}',
    '{"size": 99999999999999999999}',
    '{"parts": {}}',
    '{"parts": [{"size": 5}]}',
    '{"parts": [{"count": "two"}], "name": "x"}',
]


def test_parses_only_well_formed_objects_matching_schema(frame):
    payloads_df = frame("body STRING", [(body,) for body in VALID_JSON + INVALID])
    parsed_rows = with_parsed_json(payloads_df, "body", SCHEMA, "document").collect()
    assert len(parsed_rows) == len(VALID_JSON + INVALID)
    assert [row.body for row in parsed_rows if row.document is not None] == VALID_JSON
