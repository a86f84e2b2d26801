"""DuckDB SQL fragments shared by the `sql` modules, written for readability rather than performance."""

from agrilake.plans import DEFAULT_AS_OF

RUN_TIME = f"TIMESTAMPTZ '{DEFAULT_AS_OF.isoformat()}'"

LATEST_SENSORS = "(SELECT * FROM sensors QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY row_no DESC) = 1)"

_DATE = r"\d{4}-\d\d-\d\d"
_HOUR_AND_MINUTE = r"([01]\d|2[0-3]):[0-5]\d"
_MINUTE = f"{_DATE}T{_HOUR_AND_MINUTE}"
_INSTANT = rf"{_MINUTE}:[0-5]\d(\.\d+)?(Z|[+-]{_HOUR_AND_MINUTE})"


def _parse_time_if_valid(text: str, pattern: str, parse_expr: str) -> str:
    return f"(CASE WHEN regexp_full_match({text}, '{pattern}') AND {text} >= '0001' THEN {parse_expr} END)"


def parse_instant(text: str) -> str:
    """Parse an ISO 8601 timestamp with seconds and a time zone, yielding null if invalid."""
    return _parse_time_if_valid(text, _INSTANT, f"try_cast({text} AS TIMESTAMPTZ)")


def to_utc(timestamp: str) -> str:
    """Convert a timezone-aware timestamp to UTC wall-clock time."""
    return f"timezone('UTC', {timestamp})"


def iso_millis(timestamp: str) -> str:
    return f"strftime({to_utc(timestamp)}, '%Y-%m-%dT%H:%M:%S.%gZ')"


def nan_to_null(value: str) -> str:
    return f"(CASE WHEN NOT isnan({value}) THEN {value} END)"


def decimal(value: str, places: int = 6) -> str:
    """Cast a double to a decimal by rounding its shortest string representation."""
    return f"({value})::VARCHAR::DECIMAL(30, {places})"


def mean_half_even(total: str, count: str, places: int) -> str:
    """Divide a decimal sum by a count, rounding half to even using integer arithmetic."""
    scaled_total = f"abs(({total}) * 1000000)::HUGEINT"
    divisor = f"({count} * {10 ** (6 - places)})"
    quotient = f"({scaled_total} // {divisor})"
    twice_remainder = f"(2 * ({scaled_total} % {divisor}))"
    round_up = f"({twice_remainder} > {divisor} OR ({twice_remainder} = {divisor} AND {quotient} % 2 = 1))::INT"
    return f"((sign({total}) * ({quotient} + {round_up}))::DOUBLE / {10**places})"


def json_object(text: str) -> str:
    """Return the text if it is a valid JSON object, otherwise null."""
    return f"(CASE WHEN json_valid({text}) THEN CASE WHEN json_type({text}) = 'OBJECT' THEN {text} END END)"


def json_string(document: str, path: str) -> str:
    is_string = f"json_type({document}, '$.{path}') = 'VARCHAR'"
    return (
        f"(CASE WHEN {is_string} THEN json_extract_string({document}, '$.{path}') END)"
    )


def json_number(document: str, path: str) -> str:
    is_number = f"json_type({document}, '$.{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"(CASE WHEN {is_number} THEN json_extract_string({document}, '$.{path}')::DOUBLE END)"


def json_numeric(document: str, path: str) -> str:
    """Extract a JSON number or decimal string as a double."""
    decimal_text = rf"regexp_extract({json_string(document, path)}, '^-?\d+(\.\d+)?$')"
    return (
        f"coalesce({json_number(document, path)}, try_cast({decimal_text} AS DOUBLE))"
    )


def payload_entries(series: str, *measures: str) -> str:
    """Unnest a weather_payloads series into one row per valid time (`moment`), with the measures at the same index."""
    time_text = f"{series}.time[list_index + 1]"
    if series == "daily":
        parsed_time = _parse_time_if_valid(
            time_text, _DATE, f"try_cast({time_text} AS DATE)"
        )
    else:
        parsed_time = _parse_time_if_valid(
            time_text, _MINUTE, f"try_cast({time_text} || ':00' AS TIMESTAMP)"
        )
    measure_columns = "".join(
        f", {series}.{name}[list_index + 1] AS {name}" for name in measures
    )
    return f"""(
    SELECT payload_id, fetched_at, city, place, metadata, list_index, {parsed_time} AS moment{measure_columns}
    FROM (SELECT *, unnest(range(len({series}.time)))::INT AS list_index FROM weather_payloads)
    WHERE moment IS NOT NULL
)"""


def latest_payload_entries(series: str, *measures: str) -> str:
    """Deduplicate `payload_entries`, keeping the latest row for each city and time."""
    return f"""(
    SELECT * FROM {payload_entries(series, *measures)}
    QUALIFY row_number() OVER (PARTITION BY city, moment ORDER BY fetched_at DESC, payload_id DESC, list_index DESC) = 1
)"""
