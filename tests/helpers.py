import datetime
import math

REL, ABS = 1e-9, 1e-12


def norm(v):
    """A comparable form of a Spark or DuckDB value (floats kept as floats)."""
    if v is None:
        return None
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return norm(v.asDict())
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _skeleton(v):
    """The value with floats blanked out, to line rows up before comparing floats."""
    if isinstance(v, float):
        return "f"
    if isinstance(v, tuple):
        return tuple(_skeleton(x) for x in v)
    return (v is None, str(v))


def _coarse(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return (v is None, str(v))


def sorted_rows(rows):
    out = [tuple(norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: (tuple(_skeleton(x) for x in r), tuple(str(_coarse(x)) for x in r)))


def close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=REL, abs_tol=ABS)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(got, expected):
    g, e = sorted_rows(got), sorted_rows(expected)
    assert len(g) == len(e), (len(g), len(e))
    for x, y in zip(g, e):
        assert close(x, y), (x, y)
