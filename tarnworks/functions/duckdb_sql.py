"""DuckDB equivalents of the column functions, shared by the reference SQL used to test the jobs."""

_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",]*)'


def parse_strict_date(text: str) -> str:
    """Return SQL that parses a valid YYYY-M-D date and yields NULL for anything else."""
    return (
        f"CASE WHEN regexp_full_match({text}, '[1-9][0-9]{{3}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
        f"THEN try_cast({text} AS DATE) END"
    )


def parse_digits(text: str, max_digits: int, number_type: str) -> str:
    """Return SQL that casts the text to a number if it consists of 1 to `max_digits` digits."""
    return (
        f"CASE WHEN regexp_full_match({text}, '[0-9]{{1,{max_digits}}}') "
        f"THEN try_cast({text} AS {number_type}) END"
    )


def rounded_ratio(numerator: str, denominator: str) -> str:
    """Return SQL for the ratio, rounded half up to one decimal place."""
    return f"((({numerator}) * 100 // nullif({denominator}, 0) + 5) // 10 / 10)::DOUBLE"


def parse_id_list(text: str) -> str:
    """Return SQL that parses a string-encoded list of ids into a BIGINT list."""
    tokens = f"string_split(regexp_replace({text}, '[^0-9,]', '', 'g'), ',')"
    numbers = f"list_transform({tokens}, lambda piece: try_cast(piece AS BIGINT))"
    return f"CASE WHEN {text} <> '' THEN list_filter({numbers}, lambda n: n IS NOT NULL) END"


def terms(text: str) -> str:
    """Return SQL that tokenises the text into lowercase terms of four or more letters."""
    return rf"regexp_extract_all(lower({text}), '\p{{L}}{{4,}}')"


def parse_csv_lines(files_relation: str) -> str:
    """Return a query selecting file_path, line_number, line and fields for each CSV line."""
    raw_fields = f"regexp_extract_all(',' || line, ',({_FIELD_PATTERN})', 1)"
    unquoted = (
        """CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END"""
    )
    return rf"""
        SELECT *,
            CASE WHEN regexp_full_match(line, '{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*')
                THEN list_transform({raw_fields}, lambda f: {unquoted}) ELSE [] END AS fields
        FROM (
            SELECT file_path, generate_subscripts(lines, 1) AS line_number, unnest(lines) AS line
            FROM (
                SELECT file_path,
                    string_split_regex(regexp_replace(body, '^\x{{FEFF}}', ''), '\r?\n') AS lines
                FROM {files_relation}
            )
        )"""
