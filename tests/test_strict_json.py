"""Tests for validation of JSON lines and request bodies. The malformed JSON is synthetic."""

import json
from random import Random

import numpy as np

from stayatlas.operators.documents import validate_lines
from stayatlas.schemas import FIELD_TYPES, FLOAT, STRING
from tests.support.compare import assert_same_rows
from tests.support.tables import at, make_input_df

INVALID_JSON_OBJECTS = [
    *(
        None,
        "",
        " ",
        "null",
        "1",
        '"x"',
        "[]",
        "[{}]",
        "{",
        "{}}",
        "{}]",
        "{},",
        "{},{}",
        "{} x",
    ),
    *(
        '{},{"end":1}]',
        '{}],"x":[{}',
        "{'name':'a'}",
        '{"rate":NaN}',
        '{"rate":01}',
        '{"a":1,}',
    ),
    *(
        '{"name":"\t"}',
        '{"name":"\\x"}',
        '{"x":"\\x"}',
        "\ufeff{}",
        "{/**/}",
        "{a:1}",
        '{"a":+1}',
    ),
]
JSON_VALUES = [
    *(
        "null",
        "true",
        "0",
        "-0",
        "7",
        "10001",
        "-1",
        "7.0",
        "1e2",
        "-2.5E-1",
        "1" + "0" * 30,
    ),
    *(
        '""',
        '"7"',
        '"$a"',
        '"a\\"\\\\\\u00e8\\ud83d\\ude00\\n"',
        '"[\\"a\\"]"',
        '"NaN"',
    ),
    *("[]", '["a",null,""]', "[1]", '[["a"]]', "[{}]", "{}", '{"a":1,"a":2}'),
]


def _parse_strict_object(body: str | None) -> dict | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        value = json.loads(body or "", parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _generate_json_bodies(
    rng: Random, names: list[str], values: list[str], num_objects: int
) -> list[str]:
    def generate_members() -> str:
        count = rng.randint(0, 3)
        return ",".join(
            f'"{rng.choice(names)}" : {rng.choice(values)}' for _ in range(count)
        )

    complete_bodies = [f" {{{generate_members()}}}\n" for _ in range(num_objects)]
    return complete_bodies + [
        body[: rng.randrange(len(body))] for body in complete_bodies[::10]
    ]


def _validate_line(body: str | None) -> dict:
    null_fields = dict.fromkeys(FIELD_TYPES)
    parsed = _parse_strict_object(body)
    values = {}
    if parsed is None:
        return null_fields | {"verdict": "not_object"}
    for name, field_type in FIELD_TYPES.items():
        value = parsed.get(name)
        is_string_array = type(value) is list and {*map(type, value)} <= {
            str,
            type(None),
        }
        if field_type == FLOAT and type(value) in (int, float):
            values[name] = float(np.float32(value))
        elif value is None or (field_type == STRING and isinstance(value, str)):
            values[name] = value
        elif name == "pictures" and is_string_array:
            values[name] = value
        else:
            return null_fields | {"verdict": "wrong_type"}
    return values | {"verdict": "ok"}


def test_line_validation_matches_strict_parser(spark):
    names = ["name", "n\\u0061me", "Name", "rate", "pictures", "end", "$name"]
    bodies = INVALID_JSON_OBJECTS + _generate_json_bodies(
        Random(1), names, JSON_VALUES, 1500
    )
    lines = [
        {"line_id": n, "sent_at": at(0), "body": body} for n, body in enumerate(bodies)
    ]
    expected = [line | _validate_line(line["body"]) for line in lines]
    assert {line["verdict"] for line in expected} == {"ok", "wrong_type", "not_object"}
    assert_same_rows(validate_lines(make_input_df(spark, "doc_lines", lines)), expected)


def _validate_request(body: str | None) -> dict:
    parsed = text = _parse_strict_object(body) or {}
    for name in ("query", "multi_match", "query"):
        text = text.get(name) if isinstance(text, dict) else None
    pagination = {
        "page_from": parsed.get("from", 0),
        "page_size": parsed.get("size", 50),
    }
    if isinstance(text, str) and all(
        type(n) is int and 0 <= n <= 10_000 for n in pagination.values()
    ):
        return {"verdict": "search", "search_text": text, **pagination}
    return {"verdict": "malformed", "search_text": None, **dict.fromkeys(pagination)}
