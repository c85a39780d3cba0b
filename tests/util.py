import collections
import datetime
import decimal


def norm(v):
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def rows(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def bag(values):
    return collections.Counter(tuple(norm(x) for x in r) for r in values)
