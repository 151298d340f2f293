"""SQL builders for finding and replacing text spans in time linear in the text length.

Positions are 0-based code point offsets, and a span's end is exclusive.
"""

_CHUNK_SIZE = 256


def let(name: str, value: str, body: str) -> str:
    """Build a let binding that evaluates `value` once and binds it to `name` in `body`."""
    return f"TRANSFORM(ARRAY({value}), {name} -> {body})[0]"


def prefix_scan(values: str, step: str) -> str:
    """Build a prefix scan: an array whose element i reduces the first i integers of `values`, starting from 0.

    `step` is a SQL expression over the accumulator `so_far` and the current `item`.
    Appending copies the array, so the result is built in small chunks.
    """
    append = f"(run, item) -> ARRAY_APPEND(run, {let('so_far', 'ELEMENT_AT(run, -1)', step)})"
    chunk = f"AGGREGATE(SLICE(items, first, {_CHUNK_SIZE}), SLICE(ELEMENT_AT(runs, -1), -1, 1), {append})"
    add_chunk = f"(runs, first) -> ARRAY_APPEND(runs, SLICE({chunk}, 2, {_CHUNK_SIZE}))"
    starts = f"SEQUENCE(1, SIZE(items) + 1, {_CHUNK_SIZE})"
    return let(
        "items",
        values,
        f"FLATTEN(AGGREGATE({starts}, CAST(ARRAY(ARRAY(0)) AS ARRAY<ARRAY<INT>>), {add_chunk}))",
    )


def regex_spans(text: str, pattern: str, condition: str = "TRUE") -> str:
    """Build an array of the leftmost non-overlapping matches as (start, end, value, before, after) structs.

    `before` and `after` hold the surrounding context. SQL returns only the matched text, so positions
    are derived from the lengths of the matches and of the gaps between them.
    """
    span = (
        "NAMED_STRUCT('start', ends[i + 1] - LENGTH(value), 'end', ends[i + 1], 'value', value,"
        " 'before', RIGHT(gaps[i], 32), 'after', LEFT(gaps[i + 1], 12))"
    )
    ends = prefix_scan(
        "TRANSFORM(found, (value, i) -> LENGTH(gaps[i]) + LENGTH(value))",
        "so_far + item",
    )
    spans = let(
        "gaps",
        f"SPLIT({text}, r'{pattern}')",
        let("ends", ends, f"TRANSFORM(found, (value, i) -> {span})"),
    )
    matches = f"IF({condition}, REGEXP_EXTRACT_ALL({text}, r'{pattern}', 0), ARRAY())"
    return let("found", matches, f"IF(SIZE(found) > 0, {spans}, ARRAY())")


def running_max_ends(spans: str) -> str:
    """Build an array whose element i is the maximum end position of the first i spans."""
    return prefix_scan(f"{spans}.end", "GREATEST(so_far, item)")


def replace_spans(text: str, spans: str) -> str:
    """Build SQL that replaces each span with a placeholder for its kind, such as [EMAIL].

    Spans must be sorted by start, and overlapping spans are merged. Substrings are taken from UTF-32,
    which allows constant-time indexing. Each is prefixed with a byte order mark (BOM) so that its
    first character is never mistaken for one.
    """

    def substring(start: str, end: str) -> str:
        return f"DECODE(CONCAT(X'0000FEFF', SUBSTRING(wide, 4 * {start} + 1, 4 * ({end} - {start}))), 'UTF-32')"

    segment = f"IF(span.start < reached[i], '', CONCAT({substring('reached[i]', 'span.start')}, '[', UPPER(span.kind), ']'))"
    suffix = substring("ELEMENT_AT(reached, -1)", f"LENGTH({text})")
    joined = (
        f"CONCAT(ARRAY_JOIN(TRANSFORM({spans}, (span, i) -> {segment}), ''), {suffix})"
    )
    replaced = let(
        "wide",
        f"ENCODE(MAKE_VALID_UTF8({text}), 'UTF-32')",
        let("reached", running_max_ends(spans), joined),
    )
    return f"IF(SIZE({spans}) > 0, {replaced}, {text})"
