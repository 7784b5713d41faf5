"""The JVM strict-JSON test against Python's parser on many generated texts."""

from __future__ import annotations

import json
import random

from pyspark.sql import functions as F

from weatherloom.functions.documents import starts_as_object, strict_json_ok

TOKENS = [
    "{", "}", "[", "]", ",", ":", " ", "\n", '"a"', '"b"', '"x y"', '"\\u00e9"', '"\\n"',
    "1", "-2", "0.5", "3e2", "-0.0", "true", "false", "null",
    # Not JSON on their own:
    "x", "'a'", "NaN", "01", "1.", ".5", "+1", "tru", "//", '"\t"', '"\\q"',
]


def _random_value(rnd: random.Random, depth: int = 0):
    kind = rnd.randrange(7 if depth < 3 else 4)
    if kind == 0:
        return rnd.choice([None, True, False])
    if kind == 1:
        return rnd.choice([0, -7, 12.25, 1e-3, 123456789])
    if kind == 2:
        return rnd.choice(["", "é", "a\"b", "tab\\t", "ok"])
    if kind == 3:
        return rnd.choice(["temperature", "error"])
    if kind in (4, 5):
        return {rnd.choice(["a", "error", "b", ""]): _random_value(rnd, depth + 1) for _ in range(rnd.randrange(4))}
    return [_random_value(rnd, depth + 1) for _ in range(rnd.randrange(4))]


def _texts(n: int = 3000, seed: int = 5):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        if i % 3 == 0:
            out.append("".join(rnd.choice(TOKENS) for _ in range(rnd.randrange(1, 9))))
        else:
            text = json.dumps(_random_value(rnd), ensure_ascii=rnd.random() < 0.5)
            roll = rnd.random()
            if roll < 0.15:
                text += rnd.choice([" x", "}", "]", ",1", '{"c":1}', " \n"])
            elif roll < 0.25:
                text = rnd.choice(["[", "{", " "]) + text
            elif roll < 0.3:
                text = text[: max(1, len(text) // 2)]
            out.append(text)
    return out


def _python_strict(text: str) -> tuple[bool, bool]:
    def refuse(name):
        raise ValueError(name)

    try:
        value = json.loads(text, parse_constant=refuse)
    except ValueError:
        return False, False
    return True, isinstance(value, dict)


def test_strict_json_agrees_with_python(spark):
    texts = _texts()
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {
        r["i"]: (r["ok"], r["ok"] and r["obj"])
        for r in df.select("i", strict_json_ok(F.col("t")).alias("ok"), starts_as_object(F.col("t")).alias("obj")).collect()
    }
    mismatches = [(texts[i], got[i], _python_strict(texts[i])) for i in range(len(texts)) if got[i] != _python_strict(texts[i])]
    assert not mismatches, mismatches[:10]
    assert sum(ok for ok, _ in got.values()) > 1000
