"""Parse batches of ``INSERT`` lines into typed rows within a Spark task.

This is the most expensive step of loading a dump. Vectorized operations on the bytes of an Arrow batch are
several times faster than Spark's regular expressions, which would scan every field three times.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_IDENTIFIER = r"`[^`]*`"
_FIELD = r"(?:NULL|-?[0-9]+(?:\.[0-9]+)?|'(?:[^'\\]|\\.|'')*')"
_WHITESPACE = r"[ \n]*"
_TUPLE = (
    rf"\({_WHITESPACE}{_FIELD}{_WHITESPACE}(?:,{_WHITESPACE}{_FIELD}{_WHITESPACE})*\)"
)
_COLUMN_LIST = rf"\({_WHITESPACE}{_IDENTIFIER}{_WHITESPACE}(?:,{_WHITESPACE}{_IDENTIFIER}{_WHITESPACE})*\)"
_INSERT_PREFIX = rf"\A(?:INSERT|INSERT IGNORE|REPLACE) INTO {_IDENTIFIER}{_WHITESPACE}"
_INSERT_HEADER = rf"{_INSERT_PREFIX}(?P<listed>{_COLUMN_LIST})?{_WHITESPACE}VALUES"
STATEMENT_PATTERN = rf"(?s){_INSERT_PREFIX}(?:{_COLUMN_LIST})?{_WHITESPACE}VALUES{_WHITESPACE}{_TUPLE}{_WHITESPACE}(?:,{_WHITESPACE}{_TUPLE}{_WHITESPACE})*; *\z"
_INTEGER = r"\A-?0*[0-9]{1,19}\z"

# Sentinel bytes. They never occur in valid UTF-8, so they cannot collide with the data.
_DROP, _NULL, _COMMA, _CLOSE, _END = (bytes([code]) for code in range(0xFB, 0x100))


def _build_byte_map(replacements: Mapping[bytes, bytes]) -> np.ndarray:
    return np.frombuffer(
        bytes.maketrans(b"".join(replacements), b"".join(replacements.values())),
        np.uint8,
    )


#: Maps backslash escapes to control characters. Any other escaped character maps to itself.
_UNESCAPE_MAP = _build_byte_map(
    {b"n": b"\n", b"r": b"\r", b"t": b"\t", b"b": b"\b", b"0": b"\0", b"Z": b"\x1a"}
)
_DELIMITER_MAP = _build_byte_map(
    {b",": _COMMA, b")": _CLOSE, b";": _END, b"N": _NULL}
    | dict.fromkeys([b"U", b"L", b"(", b" ", b"\n", b"'"], _DROP)
)


def _find_escape_positions(text: np.ndarray) -> np.ndarray:
    """Return the positions of the backslashes that start an escape: every other one in a consecutive sequence."""
    backslashes = np.flatnonzero(text == ord("\\"))
    is_sequence_start = np.diff(backslashes, prepend=-2) > 1
    sequence_starts = np.maximum.accumulate(np.where(is_sequence_start, backslashes, 0))
    return backslashes[(backslashes - sequence_starts) % 2 == 0]


def _mark_delimiters(value_lists: pa.Array) -> bytes:
    """Concatenate well-formed value lists, unescape their strings and replace delimiters with sentinel bytes."""
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(value_lists)], value_lists), ""
    )[0]
    text = np.frombuffer(joined.as_buffer(), np.uint8).copy()
    escape_positions = _find_escape_positions(text)
    is_quote = text == ord("'")
    is_quote[escape_positions + 1] = False
    text[escape_positions] = ord(_DROP)
    text[escape_positions + 1] = _UNESCAPE_MAP[text[escape_positions + 1]]

    # Quotes alternately open and close string literals. An opening quote right after a closing one is an escaped quote.
    opening_quotes = np.flatnonzero(is_quote)[::2]
    text[opening_quotes[~is_quote[opening_quotes - 1]]] = ord(_DROP)
    is_unquoted = ~np.logical_xor.accumulate(is_quote)
    text[is_unquoted] = _DELIMITER_MAP[text[is_unquoted]]
    return text.tobytes().translate(None, _DROP)


def _parse_tuples(lines: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
    """Parse well-formed lines and return the line index and decoded fields of each tuple."""
    delimited = _mark_delimiters(
        pc.replace_substring_regex(lines, _INSERT_HEADER, "", max_replacements=1)
    )
    tuples = pc.split_pattern(
        pa.array(delimited.split(_CLOSE + _END)[:-1], pa.binary()), _CLOSE + _COMMA
    )
    return pc.list_parent_indices(tuples).to_numpy(), pc.split_pattern(
        tuples.flatten(), _COMMA
    )


def _cast_fields(
    fields: pa.Array, data_type: pa.DataType
) -> tuple[pa.Array, np.ndarray]:
    """Cast one column's fields to ``data_type``. Return the values and a mask of the fields that failed to cast."""
    text = pc.if_else(pc.equal(fields, _NULL), None, fields).view(pa.string())
    if pa.types.is_string(data_type):
        return text, np.zeros(len(text), bool)
    digits = pc.if_else(pc.ascii_is_decimal(pc.ascii_ltrim(text, "-")), text, None)
    try:
        values = digits.cast(data_type)
    except pa.ArrowInvalid:
        # At least one value is out of range. Casting via decimal is slower but identifies which.
        decimals = pc.if_else(
            pc.match_substring_regex(digits, _INTEGER), digits, None
        ).cast(pa.decimal128(19))
        limit = 2 ** (data_type.bit_width - 1)
        in_range = pc.and_(
            pc.greater_equal(decimals, -limit), pc.less_equal(decimals, limit - 1)
        )
        values = pc.if_else(in_range, decimals, None).cast(data_type)
    return values, np.asarray(pc.and_(values.is_null(), text.is_valid()))


def _resolve_column_lists(statements: pa.RecordBatch) -> pa.Array:
    """Return each statement's explicit column list, falling back to the table definition's; null if neither exists."""
    explicit_columns = pc.struct_field(
        pc.extract_regex(statements["line"], _INSERT_HEADER), "listed"
    )
    return pc.if_else(
        pc.equal(explicit_columns, ""), statements["defined_columns"], explicit_columns
    )


def _index_layouts(
    table_names: pa.Array, column_lists: pa.Array
) -> tuple[np.ndarray, list[tuple[str, list[str]]]]:
    """Return each statement's layout index and the batch's distinct layouts as (table name, column names) pairs."""
    encoded = pc.binary_join_element_wise(
        table_names, column_lists.fill_null(""), " "
    ).dictionary_encode()
    layouts = [
        (text.split(" ")[0], re.findall("`([^`]*)`", text))
        for text in encoded.dictionary.to_pylist()
    ]
    return encoded.indices.to_numpy(), layouts


def _take_fields(tuples: pa.ListArray, positions: np.ndarray) -> pa.Array:
    """Take the field at the given position from each tuple, or null if the position is out of bounds."""
    is_out_of_bounds = (positions < 0) | (
        positions >= tuples.value_lengths().to_numpy()
    )
    return tuples.values.take(
        pa.array(tuples.offsets.to_numpy()[:-1] + positions, mask=is_out_of_bounds)
    )


def _build_output_batch(
    schema: pa.Schema, source: pa.RecordBatch, **extra_columns: pa.Array
) -> pa.RecordBatch:
    """Build a batch with ``schema`` from ``source`` and ``extra_columns``, filling missing columns with nulls."""
    columns = dict(zip(source.column_names, source.columns)) | extra_columns
    arrays = [
        (
            columns[field.name]
            if field.name in columns
            else pa.nulls(len(source), field.type)
        )
        for field in schema
    ]
    return pa.record_batch(arrays, schema)


def slice_batch(
    statements: pa.RecordBatch, slice_bytes: int = 2**21
) -> Iterator[pa.RecordBatch]:
    """Slice the batch at line boundaries to limit memory use, since parsing needs about ten times its input size."""
    slice_ids = (
        np.cumsum(pc.binary_length(statements["line"]).to_numpy()) // slice_bytes
    )
    _, starts, lengths = np.unique(slice_ids, return_index=True, return_counts=True)
    return map(statements.slice, starts, lengths)


def parse_batch(
    statements: pa.RecordBatch,
    schema: pa.Schema,
    table_columns: Mapping[str, Sequence[str]],
    rejects_only: bool = False,
) -> Iterator[pa.RecordBatch]:
    """Yield the rows of valid statements, unless ``rejects_only``, then the rejected statements with their reasons.

    ``table_columns`` maps each table to the columns of ``schema`` that it populates.
    """
    is_well_formed = np.asarray(
        pc.match_substring_regex(statements["line"], STATEMENT_PATTERN)
    )
    tuple_to_line, tuples = _parse_tuples(statements["line"].filter(is_well_formed))
    tuple_to_statement = np.flatnonzero(is_well_formed)[tuple_to_line]
    column_lists = _resolve_column_lists(statements)
    statement_to_layout, layouts = _index_layouts(
        statements["table_name"], column_lists
    )
    tuple_to_layout = statement_to_layout[tuple_to_statement]

    # Assign reject reasons from lowest to highest precedence, since later assignments overwrite earlier ones.
    reject_reasons = np.full(len(statements), "", object)
    values = {}
    for name in {
        name
        for table, names in layouts
        for name in names
        if name in table_columns[table]
    }:
        positions = [
            names.index(name) if name in names and name in table_columns[table] else -1
            for table, names in layouts
        ]
        values[name], cast_failed = _cast_fields(
            _take_fields(tuples, np.array(positions)[tuple_to_layout]),
            schema.field(name).type,
        )
        reject_reasons[tuple_to_statement[cast_failed]] = "bad_value"
    expected_field_counts = np.array([len(names) for _, names in layouts], int)[
        tuple_to_layout
    ]
    reject_reasons[
        tuple_to_statement[tuples.value_lengths().to_numpy() != expected_field_counts]
    ] = "field_count"
    reject_reasons[np.asarray(column_lists.is_null())] = "no_columns"
    reject_reasons[~is_well_formed] = "syntax"
    is_valid = reject_reasons == ""

    if not rejects_only:
        first_tuple_index = np.searchsorted(tuple_to_statement, tuple_to_statement)
        tuple_no = pa.array(np.arange(len(tuples)) - first_tuple_index + 1, pa.int32())
        source_metadata = statements.drop_columns(["line", "defined_columns"]).take(
            tuple_to_statement
        )
        yield _build_output_batch(
            schema, source_metadata, tuple_no=tuple_no, **values
        ).filter(is_valid[tuple_to_statement])
    yield _build_output_batch(
        schema, statements, reason=pa.array(reject_reasons, pa.string())
    ).filter(~is_valid)
