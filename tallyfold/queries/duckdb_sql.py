"""SQL fragments shared by the DuckDB reference queries."""


def integer(expr: str) -> str:
    return rf"""CASE WHEN regexp_full_match({expr}, '[\s\x0b]*[+-]?[0-9]+[\s\x0b]*')
        THEN try_cast(regexp_extract({expr}, '[+-]?[0-9]+') AS INTEGER) END"""


def day(expr: str) -> str:
    pattern = r"'(?s)^[\s\x0b]*(\d{4})(?:-(\d\d?)(?:-(\d\d?)(?:[ T].*)?)?)?[\s\x0b]*$'"
    year, month, day_of_month = (
        f"regexp_extract({expr}, {pattern}, {group})" for group in (1, 2, 3)
    )
    month_and_day = ", ".join(
        f"coalesce(nullif({part}, ''), '1')" for part in (month, day_of_month)
    )
    return f"""CASE WHEN {year} NOT IN ('', '0000')
        THEN try_cast(concat_ws('-', {year}, {month_and_day}) AS DATE) END"""


def utf16_length(expr: str) -> str:
    return rf"length(regexp_replace({expr}, '[\x{{10000}}-\x{{10FFFF}}]', 'xx', 'g'))::INTEGER"


def lower(expr: str) -> str:
    """Lowercase `expr`, special-casing dotted I and final sigma as DuckDB maps per character."""
    sigma_replaced = rf"regexp_replace({expr}, '([\p{{Lu}}\p{{Ll}}])Σ($|[^\p{{Lu}}\p{{Ll}}])', '\1ς\2', 'g')"
    return f"lower(replace({sigma_replaced}, 'İ', 'i' || chr(775)))"


def tokens(expr: str) -> str:
    return rf"""CASE WHEN regexp_full_match({expr}, '[\s\x0b]+') THEN []::VARCHAR[]
        ELSE regexp_split_to_array(regexp_replace({lower(expr)}, '[\s\x0b]+$', ''), '[\s\x0b]')
        END"""


def words(expr: str) -> str:
    return rf"regexp_extract_all({lower(expr)}, '[^\s\x0b]+')"


def string_hash(expr: str) -> str:
    code_points = (
        f"list_transform(string_split({expr}, ''), lambda c: unicode(c)::BIGINT)"
    )
    hash_step = """if(u < 65536, h * 31 + u,
        (h * 31 + 55296 + (u - 65536) // 1024) * 31 + 56320 + u % 1024) % 4294967296"""
    unsigned_hash = (
        f"list_reduce(list_prepend(0::BIGINT, {code_points}), lambda h, u: {hash_step})"
    )
    return f"""CASE WHEN {expr} = '' THEN 0 WHEN {expr} IS NOT NULL
        THEN (({unsigned_hash} + 2147483648) % 4294967296 - 2147483648)::INTEGER END"""


def bucket(expr: str, num_buckets: int | str) -> str:
    return f"((coalesce({string_hash(expr)}, 0) % {num_buckets} + {num_buckets}) % {num_buckets})::INTEGER"


def year_earlier(timestamp: str) -> str:
    return f"""{timestamp} - INTERVAL 1 YEAR
        + to_days((month({timestamp}) = 2 AND day({timestamp}) = 29)::INTEGER)"""


def in_year(date: str, year: int) -> str:
    return f"({date} > DATE '{year}-01-01' AND {date} < DATE '{year}-12-31')"


def year_sum(year: int, amount: str = "amount") -> str:
    return f"coalesce(sum({amount}) FILTER {in_year('sale_day', year)}, 0)"


def growth(current: str, previous: str) -> str:
    return f"if({previous} = 0, 0, ({current} - {previous})::DOUBLE / ({previous})::DOUBLE * 100)"


def growth_columns(current: str, previous: str) -> str:
    return f"""({current})::DOUBLE AS current_sum, ({previous})::DOUBLE AS previous_sum,
        {growth(current, previous)} AS growth_pct"""


GROWTH_2015 = growth_columns(year_sum(2015), year_sum(2014))

REPORTS = (
    f"(SELECT *, coalesce({integer('cnt')}, 0) AS cnt_value FROM activity_reports)"
)

DISTINCT_REPORTS = f"(SELECT DISTINCT * FROM {REPORTS})"

LAST_REPORTS = f"""(SELECT * FROM {REPORTS}
    QUALIFY row_number() OVER (PARTITION BY city_id, user_id ORDER BY report_id DESC) = 1)"""

SPLIT_LINES = r"""(SELECT file_name, line,
        row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS line_pos,
        string_split(rtrim(line, chr(9)), chr(9)) AS fields
    FROM activity_lines)"""

ACCEPTED_LINES = f"""(SELECT file_name, line_pos, fields[1] AS city_id, fields[2] AS school_id,
        fields[3] AS user_id, {integer("fields[4]")} AS cnt
    FROM {SPLIT_LINES} WHERE len(fields) >= 4)"""

LAST_LINES = f"""(SELECT city_id, user_id, coalesce(cnt, 0) AS cnt_value FROM {ACCEPTED_LINES}
    QUALIFY row_number() OVER (
        PARTITION BY city_id, user_id ORDER BY file_name DESC, line_pos DESC) = 1)"""

SALES = f"""(SELECT *, {day("sale_date")} AS sale_day,
        coalesce(sales, 0)::DECIMAL(18, 2) AS amount,
        coalesce(discount, 0)::DECIMAL(18, 2) AS rebate
    FROM sale_records)"""
