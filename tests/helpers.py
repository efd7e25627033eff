import math


def norm(value, digits=6):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, digits)
    if getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v, digits) for v in value)
    return value


def rows_of(records, digits=6):
    return sorted((tuple(norm(v, digits) for v in r) for r in records), key=repr)


def assert_same_rows(spark_df, duck_rows, digits=6):
    got = rows_of(spark_df.collect(), digits)
    want = rows_of(duck_rows, digits)
    assert len(got) == len(want)
    if got != want:
        diff = set(got) ^ set(want)
        # Values within rounding of each other count as equal.
        bad = [d for d in diff if not any(_close(d, o) for o in diff if o is not d)]
        assert not bad, bad[:5]


def _close(a, b, tol=2e-6):
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if abs(x - y) > tol * max(1.0, abs(x), abs(y)):
                return False
        elif x != y:
            return False
    return True
