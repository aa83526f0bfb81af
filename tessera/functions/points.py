"""Parsing of labelled points written as text.

Three forms are accepted, without trimming:

* ``(label,[x1,x2,...])``                       - dense features;
* ``(label,(size,[i1,i2,...],[v1,v2,...]))``    - sparse features, expanded to ``size`` slots;
* ``label,x1 x2 ...``                           - features separated by single spaces.

Numbers are decimal doubles (optional sign, fraction and exponent). Anything else - an empty
feature list, padding, a header, 'nan' - is malformed and parses to a null label.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_LIST = NUMBER + r"(?:," + NUMBER + r")*"
_INDEX_LIST = r"[0-9]+(?:,[0-9]+)*"

DENSE_FORM = r"^\((" + NUMBER + r"),\[(" + _LIST + r")\]\)\z"
SPARSE_FORM = r"^\((" + NUMBER + r"),\(([0-9]+),\[(" + _INDEX_LIST + r")\],\[(" + _LIST + r")\]\)\)\z"
PLAIN_FORM = r"^(" + NUMBER + r"),(" + NUMBER + r"(?: " + NUMBER + r")*)\z"


def _doubles(text: Column, sep: str) -> Column:
    return F.transform(F.split(text, sep), lambda x: x.try_cast("double"))


def point_label_and_features(value: Column) -> tuple[Column, Column]:
    """(label, features array<double>) of a text point; both null when malformed."""
    dense = value.rlike(DENSE_FORM)
    sparse = value.rlike(SPARSE_FORM)
    plain = value.rlike(PLAIN_FORM)

    size = F.regexp_extract(value, SPARSE_FORM, 2).try_cast("int")
    idx = F.transform(F.split(F.regexp_extract(value, SPARSE_FORM, 3), ","), lambda x: x.try_cast("int"))
    vals = _doubles(F.regexp_extract(value, SPARSE_FORM, 4), ",")
    expanded = F.transform(
        F.sequence(F.lit(0), size - 1),
        lambda i: F.coalesce(F.get(vals, F.array_position(idx, i) - 1), F.lit(0.0)))
    sparse_ok = (sparse & (size > 0) & (F.size(idx) == F.size(vals))
                 & F.forall(idx, lambda i: i.isNotNull() & (i < size))
                 & (F.size(F.array_distinct(idx)) == F.size(idx)))

    label = (F.when(dense, F.regexp_extract(value, DENSE_FORM, 1))
             .when(sparse_ok, F.regexp_extract(value, SPARSE_FORM, 1))
             .when(plain, F.regexp_extract(value, PLAIN_FORM, 1))).cast("double")
    features = (F.when(dense, _doubles(F.regexp_extract(value, DENSE_FORM, 2), ","))
                .when(sparse_ok, expanded)
                .when(plain, _doubles(F.regexp_extract(value, PLAIN_FORM, 2), " ")))
    return label, features
