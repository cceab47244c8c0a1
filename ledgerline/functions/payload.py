"""Reading an order's item list text.

An order carries its items as JSON-like text, e.g. ``[{"ProductID": 11, "Quantity": 12}]``,
sometimes with single quotes.  The rules:

- Every ``'`` becomes ``"`` first, so single-quoted lists can be read.
- The text must be exactly one JSON value (white space around it allowed).  Anything
  else -- truncated text, text after the closing bracket, non-JSON -- gives no items.
- ``[]``, ``{}`` and ``""`` give no items; a list gives its elements in order.
- ``ProductID``: the value of that exact key, the last one if repeated, null when
  absent; a string holding an integer counts as that integer.
- ``Quantity``: the value of that key, the last if repeated, 0 when absent; numbers
  are truncated toward zero, ``true`` is 1 and ``false`` 0, integer strings are parsed.

Some cells cannot be expanded safely and must stop the silver build (the *payload
gate*): null, blank or missing-value cells; a JSON null, number, boolean, non-empty
string or non-empty object; a list with a non-object element; an item whose Quantity
is null, a list, an object or a non-integer string; an item whose ProductID is present
but is neither an integer nor a string holding one.

Everything here is a built-in Spark expression, so parsing runs inside the JVM with no
Python worker.  Most lists are plain ``[{"ProductID": n, "Quantity": n}, ...]``; a
regular expression recognises exactly those (JSON integers, JSON white space) and
their items are extracted with ``regexp_extract_all`` alone.  Every other text goes
through the ``variant`` parser.  ``parse_json`` alone accepts trailing text
after the first value; wrapping the text as ``[text, "<end marker>"]`` and requiring
exactly the marker as the second and last element proves the text is one whole value.
Duplicate keys need ``spark.sql.variant.allowDuplicateKeys``, which ``with_payload``
sets on the session (see ``settings``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.settings import prepare_session

# Cell texts that CSV readers treat as a missing value (they fail the payload gate).
MISSING_VALUE_TOKENS = [
    "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "None",
    "<NA>", "#N/A", "#NA", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]

# Bare literals that lenient JSON readers take as numbers; numbers fail the gate.
NUMBER_LITERALS = ["NaN", "Infinity", "-Infinity"]

# A string holding an integer: optional sign and digits, white space around allowed.
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"

BLANK_TEXT = r"^\s*$"

# Second element of the wrapper list.  Text would have to contain this exact escape
# sequence right after a complete value to pass for a single value.
_END_MARKER_JSON = "\\u0000ledgerline-end"
_END_MARKER = "\u0000ledgerline-end"

# JSON white space and JSON integers (no leading zeros) that surely fit in 64 bits;
# lists with longer ones are left to the variant parser.
_WS = r"[ \t\n\r]*"
_JSON_INT = r"-?(?:0|[1-9][0-9]{0,17})"
_PLAIN_ITEM = (
    r"\{" + _WS + r'"ProductID"' + _WS + ":" + _WS + _JSON_INT + _WS + "," + _WS
    + r'"Quantity"' + _WS + ":" + _WS + _JSON_INT + _WS + r"\}"
)
# A list of plain items only, e.g. [{"ProductID": 11, "Quantity": 12}], or an empty list.
# The repeated group is possessive: matching it takes no stack, however long the list is.
PLAIN_LIST = (
    "^" + _WS + r"\[" + _WS + "(?:" + _PLAIN_ITEM + "(?:" + _WS + "," + _WS + _PLAIN_ITEM + ")*+)?"
    + _WS + r"\]" + _WS + "$"
)
_PLAIN_PRODUCT = r'"ProductID"' + _WS + ":" + _WS + "(" + _JSON_INT + ")"
_PLAIN_QUANTITY = r'"Quantity"' + _WS + ":" + _WS + "(" + _JSON_INT + ")"

_INTEGRAL = ["BIGINT", "INT", "SMALLINT", "TINYINT"]
_FRACTIONAL = ["DOUBLE", "FLOAT"]

def normalize_quotes(text: Column) -> Column:
    """Every ``'`` (U+0027) becomes ``"`` (U+0022); nothing else changes."""
    # ``translate`` would look up every character; this is many times faster on long lists.
    return F.replace(text, F.lit("'"), F.lit('"'))


def _is_number(type_name: Column) -> Column:
    return type_name.isin(_INTEGRAL + _FRACTIONAL) | type_name.startswith("DECIMAL")


def _element_facts(e: Column) -> Column:
    quantity = F.try_variant_get(e, "$.Quantity", "variant")
    product = F.try_variant_get(e, "$.ProductID", "variant")
    return F.struct(
        F.schema_of_variant(e).alias("et"),
        F.schema_of_variant(quantity).alias("qt"),
        F.try_variant_get(e, "$.Quantity", "string").alias("qs"),
        F.schema_of_variant(product).alias("pt"),
        F.try_variant_get(e, "$.ProductID", "string").alias("ps"),
        F.try_variant_get(e, "$.ProductID", "double").alias("pd"),
        F.try_variant_get(e, "$.ProductID", "bigint").alias("ProductID"),
        F.try_variant_get(e, "$.Quantity", "bigint").isNull().alias("no_quantity"),
        F.coalesce(F.try_variant_get(e, "$.Quantity", "bigint"), F.lit(0).cast("bigint")).alias(
            "Quantity"
        ),
    )


def _element_fails(x: Column) -> Column:
    not_object = ~F.coalesce(x["et"].startswith("OBJECT"), F.lit(False))
    bad_quantity = F.coalesce(
        (x["qt"] == "VOID")
        | x["qt"].startswith("ARRAY")
        | x["qt"].startswith("OBJECT")
        | ((x["qt"] == "STRING") & ~F.coalesce(x["qs"].rlike(INTEGER_TEXT), F.lit(False)))
        | (x["qt"].isNotNull() & x["no_quantity"]),  # beyond 64 bits
        F.lit(False),
    )
    good_product = F.coalesce(
        ((x["pt"] == "STRING") & x["ps"].rlike(INTEGER_TEXT))
        | (_is_number(x["pt"]) & (x["pd"] == F.rint(x["pd"]))),
        F.lit(False),
    )
    bad_product = x["pt"].isNotNull() & (~good_product | x["ProductID"].isNull())
    return not_object | bad_quantity | bad_product


def with_payload(df: DataFrame, text_col: str = "products", out: str = "payload") -> DataFrame:
    """Add ``out``: a struct describing the item list text in ``text_col``.

    Fields:
      ``gate``     true when the cell fails the payload gate;
      ``status``   ``'gate'``, ``'items'`` (at least one element) or ``'none'``;
      ``reason``   for a cell without items that passes the gate: ``'empty'`` when it
                   is one JSON value holding no items, ``'unreadable'`` otherwise;
      ``n_items``  number of elements (0 for 'none', null for 'gate');
      ``items``    ``array<struct<ProductID bigint, Quantity bigint>>`` in list order,
                   null unless status is 'items'.
    """
    prepare_session(df.sparkSession)
    raw = F.col(text_col)
    norm = normalize_quotes(raw)
    staged = df.withColumn("__pl_plain", F.coalesce(norm.rlike(PLAIN_LIST), F.lit(False)))
    plain = F.col("__pl_plain")
    wrapped = F.when(
        ~plain, F.try_parse_json(F.concat(F.lit("["), norm, F.lit(',"' + _END_MARKER_JSON + '"]')))
    )
    staged = staged.withColumn("__pl_w", wrapped)
    w = F.col("__pl_w")
    one_value = F.coalesce(
        (F.try_variant_get(w, "$[1]", "string") == F.lit(_END_MARKER))
        & F.try_variant_get(w, "$[2]", "variant").isNull(),
        F.lit(False),
    )
    staged = staged.withColumn("__pl_v", F.when(one_value, F.try_variant_get(w, "$[0]", "variant")))
    staged = staged.withColumn("__pl_one", one_value).drop("__pl_w")
    v = F.col("__pl_v")
    vt = F.schema_of_variant(v)
    staged = staged.withColumn("__pl_t", vt).withColumn(
        "__pl_list",
        F.when(F.col("__pl_t").startswith("ARRAY"), F.try_variant_get(v, "$", "array<variant>")),
    )
    t = F.col("__pl_t")
    staged = staged.withColumn("__pl_facts", F.transform(F.col("__pl_list"), _element_facts))

    token = (
        raw.isNull()
        | raw.rlike(BLANK_TEXT)
        | raw.isin(MISSING_VALUE_TOKENS)
        | F.trim(norm).isin(NUMBER_LITERALS)
    )
    top_fails = F.col("__pl_one") & (
        (t == "VOID")
        | (t == "BOOLEAN")
        | _is_number(t)
        | ((t == "STRING") & (F.coalesce(F.try_variant_get(v, "$", "string"), F.lit("")) != ""))
        | (t.startswith("OBJECT") & (t != "OBJECT<>"))
    )
    element_fails = F.coalesce(F.exists(F.col("__pl_facts"), _element_fails), F.lit(False))
    # Columns of their own for what the result needs several times; Spark would copy all of it there.
    fails = F.coalesce(token | top_fails | element_fails, F.lit(True))
    staged = staged.withColumn("__pl_gate", F.when(plain, F.lit(False)).otherwise(fails))
    gate = F.col("__pl_gate")
    # Casts of whole arrays are compiled; a lambda would be interpreted for every item.
    products, quantities = (
        F.regexp_extract_all(norm, F.lit(pattern), F.lit(1)).cast("array<bigint>") for pattern in (_PLAIN_PRODUCT, _PLAIN_QUANTITY)
    )
    plain_items = F.arrays_zip(products, quantities).cast("array<struct<ProductID:bigint,Quantity:bigint>>")
    staged = staged.withColumn("__pl_plain_items", F.when(plain, plain_items))
    variant_items = F.transform(
        F.col("__pl_facts"),
        lambda x: F.struct(x["ProductID"].alias("ProductID"), x["Quantity"].alias("Quantity")),
    )
    all_items = F.when(plain, F.col("__pl_plain_items")).otherwise(variant_items)
    # Each plain item has one opening brace, so counting them needs no items.
    braces = F.length(raw) - F.length(F.replace(raw, F.lit("{"), F.lit("")))
    elements = F.coalesce(F.size(F.col("__pl_facts")), F.lit(0))
    staged = staged.withColumn("__pl_n", F.when(plain, braces).otherwise(elements))
    n = F.col("__pl_n")
    one = plain | F.col("__pl_one")
    has_items = n > 0
    result = F.struct(
        gate.alias("gate"),
        F.when(gate, "gate").when(has_items, "items").otherwise("none").alias("status"),
        F.when(gate | has_items, F.lit(None).cast("string"))
        .when(one, "empty")
        .otherwise("unreadable")
        .alias("reason"),
        F.when(gate, F.lit(None).cast("bigint")).otherwise(n.cast("bigint")).alias("n_items"),
        F.when(~gate & has_items, all_items).alias("items"),
    )
    return staged.withColumn(out, result).drop(
        "__pl_plain", "__pl_plain_items", "__pl_gate", "__pl_n", "__pl_v", "__pl_one", "__pl_t", "__pl_list", "__pl_facts"
    )
