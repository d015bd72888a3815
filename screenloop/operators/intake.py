"""Validation and parsing of incoming prediction requests, lab result messages and forms.

Bodies are parsed once into ``VARIANT`` with ``try_parse_json``. Variant keeps the JSON type of
each value, so it can tell an absent key from JSON ``null``, the number ``1`` from the string
``"1"`` and ``true`` from ``1`` -- the distinctions the service's acceptance rules rely on.
All checks are built-in expressions; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenloop.functions.exprs import flag_sum
from screenloop.schema import FLAGS

_NUMERIC_OR_BOOL = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT", "BOOLEAN")


def _field(v: Column, path: str) -> Column:
    """The variant at ``path``; SQL NULL when the key is absent, variant null for JSON null."""
    return F.variant_get(v, path, "variant")


def _present(v: Column, path: str) -> Column:
    return _field(v, path).isNotNull()


def _is_object(v: Column) -> Column:
    s = F.schema_of_variant(v)
    return F.coalesce(s.startswith("OBJECT<") & (s != "OBJECT<>"), F.lit(False))


def _binary_value(field: Column) -> Column:
    """The field as int 0 or 1 when it is a JSON number equal to 0 or 1 or a boolean;
    otherwise NULL. Strings, nulls, nested values and other numbers are rejected."""
    t = F.schema_of_variant(field)
    numeric = t.isin(*_NUMERIC_OR_BOOL) | t.startswith("DECIMAL")
    d = F.try_variant_get(field, "$", "double")
    return F.when(numeric & d.isin(0.0, 1.0), d.cast("int"))


def parsed_body(body: str = "body") -> Column:
    return F.try_parse_json(F.col(body))


def _fenced(df: DataFrame) -> DataFrame:
    """Return ``df`` behind a one-row-per-row generator.

    Filters on the validation results (``valid``, ``error``) would otherwise be pushed below
    the projection that computes them, with the parsing expressions substituted into the
    filter -- so every body would be parsed again for the filter. A filter cannot move below
    a generator whose output it reads, so the parse runs once per row."""
    return df.select(F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns]))))


def request_checks(df: DataFrame, body: str = "body") -> DataFrame:
    """Add ``errors`` (array, in the service's order of checks), ``valid`` and the parsed
    ``patient_id`` and flags to each request row.

    The body is parsed once into a column and each field is extracted once in a following
    projection; the checks then read those columns, so no row is parsed more than once."""
    parsed = df.withColumn("_v", parsed_body(body))
    v = F.col("_v")
    fields = parsed.withColumns(
        {
            "_is_obj": _is_object(v),
            "_has_pid": _present(v, "$.patient_id"),
            "_has_sym": _present(v, "$.symptoms"),
            "_patient_id": F.try_variant_get(v, "$.patient_id", "string"),
            **{f"_raw_{f}": _field(v, f"$.symptoms.{f}") for f in FLAGS},
        }
    )
    values = fields.withColumns({f"_{f}": _binary_value(F.col(f"_raw_{f}")) for f in FLAGS})
    symptom_errors = F.array_compact(
        F.array(
            *[
                F.when(F.col(f"_raw_{f}").isNull(), F.lit(f"Missing symptom: {f}")).when(
                    F.col(f"_{f}").isNull(), F.lit(f"Invalid value for {f}: must be 0 or 1")
                )
                for f in FLAGS
            ]
        )
    )
    errors = (
        F.when(~F.col("_is_obj"), F.array(F.lit("No JSON data provided")))
        .when(~F.col("_has_pid"), F.array(F.lit("patient_id is required")))
        .when(~F.col("_has_sym"), F.array(F.lit("symptoms are required")))
        .otherwise(symptom_errors)
    )
    out = values.withColumn("errors", errors).withColumn("valid", F.size("errors") == 0)
    return _fenced(out.drop("_v", "_is_obj", "_has_pid", "_has_sym", *[f"_raw_{f}" for f in FLAGS]))


def validate_requests(requests: DataFrame, body: str = "body") -> DataFrame:
    """Per request row: ``valid`` and the list of reasons it is rejected."""
    checked = request_checks(requests, body)
    return checked.select("request_id", "received_at", "valid", "errors")


def parse_requests(requests: DataFrame, body: str = "body") -> DataFrame:
    """Accepted requests flattened into the patient id (as given) and ten 0/1 flags."""
    checked = request_checks(requests, body).filter(F.col("valid"))
    return checked.select(
        "request_id",
        "received_at",
        F.col("_patient_id").alias("patient_id"),
        *[F.col(f"_{f}").alias(f) for f in FLAGS],
    )


def split_requests(requests: DataFrame, body: str = "body") -> tuple[DataFrame, DataFrame]:
    """Accepted requests (parsed) and rejected requests (with their errors)."""
    return split_checked(request_checks(requests, body), body)


def split_checked(checked: DataFrame, body: str = "body") -> tuple[DataFrame, DataFrame]:
    """Split the output of ``request_checks`` into accepted (parsed) and rejected requests."""
    accepted = checked.filter(F.col("valid")).select(
        "request_id",
        "received_at",
        F.col("_patient_id").alias("patient_id"),
        *[F.col(f"_{f}").alias(f) for f in FLAGS],
    )
    rejected = checked.filter(~F.col("valid")).select("request_id", "received_at", body, "errors")
    return accepted, rejected


def validate_feedback(messages: DataFrame, body: str = "body") -> DataFrame:
    """Check each lab result message: the first error that applies, or the clean result.

    prediction_id is the string as given (no trimming); actual_result is the accepted 0/1."""
    parsed = messages.withColumn("_v", parsed_body(body))
    v = F.col("_v")
    fields = parsed.select(
        "message_id",
        "received_at",
        _is_object(v).alias("_is_obj"),
        _present(v, "$.prediction_id").alias("_has_pid"),
        F.try_variant_get(v, "$.prediction_id", "string").alias("prediction_id"),
        _field(v, "$.actual_result").alias("_raw"),
    ).withColumn("_result", _binary_value(F.col("_raw")))
    error = (
        F.when(~F.col("_is_obj"), "No JSON data provided")
        .when(~F.col("_has_pid"), "prediction_id is required")
        .when(F.col("_raw").isNull(), "actual_result is required")
        .when(F.col("_result").isNull(), "actual_result must be 0 or 1")
    )
    return _fenced(
        fields.select(
            "message_id",
            "received_at",
            "prediction_id",
            F.when(error.isNull(), F.col("_result")).alias("actual_result"),
            error.alias("error"),
        )
    )


def trimmed(text: Column) -> Column:
    """``text`` without leading and trailing white space of any kind (blanks, tabs, line breaks)."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def parse_result_forms(forms: DataFrame) -> DataFrame:
    """Typed result entries: trimmed id, 0/1 result read from the chosen text, and a status.

    ``1 - Positive`` / ``Positive (1)`` read 1 and ``0 - Negative`` / ``Negative (0)`` read 0.
    A blank id or the placeholder ``Select`` is ``missing_id``; no readable result is
    ``missing_result``."""
    pid = trimmed(F.col("prediction_id"))
    text = F.coalesce(F.col("result"), F.lit(""))
    result = F.when(text.contains("Positive"), 1).when(text.contains("Negative"), 0)
    status = (
        F.when(pid.isNull() | (pid == "") | (pid == "Select"), "missing_id")
        .when(result.isNull(), "missing_result")
        .otherwise("accepted")
    )
    return forms.select(
        "form_id",
        "submitted_at",
        "source",
        pid.alias("prediction_id"),
        result.cast("int").alias("actual_result"),
        status.alias("status"),
    )


def require_symptoms(parsed: DataFrame, minimum: int = 1) -> DataFrame:
    """Active symptom count per request; requests with fewer than ``minimum`` are rejected."""
    n = flag_sum()
    return parsed.select("request_id", n.alias("symptom_count"), (n >= minimum).alias("accepted"))


def default_patient_ids(parsed: DataFrame, style: str = "web") -> DataFrame:
    """Give blank patient ids a generated one from the receipt time (UTC) and the row key.

    ``web``: ``PT-yyyyMMdd-HHmmss-<request_id>``; ``notebook``:
    ``PATIENT_yyyyMMddHHmmss_<request_id>``. Non-blank ids are never changed."""
    ts = F.col("received_at")
    key = F.col("request_id").cast("string")
    if style == "web":
        generated = F.concat(F.lit("PT-"), F.date_format(ts, "yyyyMMdd-HHmmss"), F.lit("-"), key)
    elif style == "notebook":
        generated = F.concat(F.lit("PATIENT_"), F.date_format(ts, "yyyyMMddHHmmss"), F.lit("_"), key)
    else:
        raise ValueError(f"unknown style {style!r}; expected 'web' or 'notebook'")
    blank = F.col("patient_id").isNull() | (trimmed(F.col("patient_id")) == "")
    return parsed.select(
        "request_id",
        F.when(blank, generated).otherwise(F.col("patient_id")).alias("patient_id"),
        blank.alias("defaulted"),
    )
