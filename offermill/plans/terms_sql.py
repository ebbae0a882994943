"""Common table expressions shared by the DuckDB reference queries that accompany the jobs.

The reference queries define each job's expected output as directly as possible, without regard for
scalability. The tests compare each job against its reference query.
"""

_WHITE_SPACE = r"[\s\v\pZ\x1c-\x1f\x85]"


def trimmed(expr: str) -> str:
    """Return SQL that strips leading and trailing whitespace from ``expr``."""
    return f"regexp_replace({expr}, '^{_WHITE_SPACE}+|{_WHITE_SPACE}+$', '', 'g')"


def parse_decimal(expr: str) -> str:
    """Return SQL that casts ``expr`` to a double, or yields NULL if it is not a plain decimal number."""
    return rf"TRY_CAST(regexp_extract({trimmed(expr)}, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') AS DOUBLE)"


def phone_key(expr: str) -> str:
    """Return SQL that extracts the digits of ``expr``, or yields NULL unless there are exactly ten."""
    return f"nullif(regexp_extract(regexp_replace({expr}, '[^0-9]', '', 'g'), '^[0-9]{{10}}$'), '')"


def positive_or_null(expr: str) -> str:
    """Return SQL that yields ``expr`` if it is positive and finite, and NULL otherwise."""
    return f"CASE WHEN {expr} > 0 AND isfinite({expr}) THEN {expr} END"


def to_utc(expr: str) -> str:
    """Return SQL that converts ``expr`` to a naive UTC timestamp, regardless of the connection's time zone."""
    return f"make_timestamp(epoch_us({expr}))"


def _string_at(path: str, document: str = "doc") -> str:
    return f"CASE WHEN json_type({document}, '{path}') = 'VARCHAR' THEN {document} ->> '{path}' END"


def _integer_at(path: str) -> str:
    return f"""TRY_CAST(CASE WHEN json_type(doc, '{path}') IN ('BIGINT', 'UBIGINT') THEN doc ->> '{path}'
        ELSE regexp_extract({_string_at(path)}, '^[0-9]{{1,18}}$') END AS BIGINT)"""


# All stored listings with derived reporting columns, the latest record per URL and the first record per version.
LISTING_CTES = f"""
listing AS (
    SELECT * REPLACE ({to_utc("stored_at")} AS stored_at),
        CASE WHEN regexp_full_match(published_date, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
            AND published_date NOT LIKE '%0000'
            THEN try_strptime(published_date, '%d/%m/%Y')::DATE END AS published_on,
        nullif(trim(string_split(detail_location, ',')[-1], ' '), '') AS province,
        nullif(trim(string_split(detail_location, ',')[-2], ' '), '') AS district,
        nullif(trim(string_split(detail_location, ',')[-3], ' '), '') AS ward,
        1000 * {positive_or_null("price")} / {positive_or_null("area")} AS unit,
        {phone_key("phone_number")} AS phone_key
    FROM listing_store
),
latest_listing AS (
    SELECT * FROM listing
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY stored_at DESC, record_id DESC) = 1
),
listing_version AS (
    SELECT *, count(*) OVER (PARTITION BY url, published_date) AS copies FROM listing
    QUALIFY row_number() OVER (PARTITION BY url, published_date ORDER BY stored_at, record_id) = 1
)"""

_FIRST_DIRECTION = "list_filter(json_extract(doc, '$.params[*]'), lambda entry: (entry ->> '$.id') = 'direction')[1]"

# All stored ads with typed fields. For duplicate JSON keys, DuckDB reads the first value and the jobs read the last.
AD_CTES = f"""
ad AS (
    SELECT record_id, list_id, stored_at,
        CASE WHEN list_time BETWEEN -62135596800000 AND 253402300799999
            THEN make_timestamp(list_time * 1000) END AS listed_at,
        {_string_at("$.ad.subject")} AS subject,
        {_string_at("$.ad.province")} AS province,
        {_string_at("$.ad.district")} AS district,
        {_string_at("$.ad.ward")} AS ward,
        {_string_at("$.ad.seller.phone")} AS seller_phone,
        {_integer_at("$.ad.price")} AS price_vnd,
        {_integer_at("$.ad.rooms")} AS rooms,
        {_integer_at("$.ad.seller.id")} AS seller_id,
        CASE WHEN json_type(doc, '$.ad.size') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (doc ->> '$.ad.size')::DOUBLE ELSE {parse_decimal(_string_at("$.ad.size"))} END AS size_m2,
        CASE WHEN json_type(doc, '$.ad.images') = 'ARRAY'
            THEN json_array_length(doc, '$.ad.images')::INT END AS n_images,
        {_string_at("$.value", _FIRST_DIRECTION)} AS direction
    FROM ad_store
)"""

# The current offers from both sites in a common schema.
OFFER_CTES = f"""{LISTING_CTES}, {AD_CTES},
offer AS (
    SELECT 'listing' AS site, url AS offer_id, published_on, trim(title, ' ' || chr(10)) AS title,
        province, district, ward, {positive_or_null("price")} AS price, {positive_or_null("area")} AS area,
        no_bedroom::BIGINT AS bedrooms, phone_key
    FROM latest_listing
    UNION ALL
    SELECT 'ad', list_id::VARCHAR, (listed_at + INTERVAL 7 HOUR)::DATE, trim(subject, ' ' || chr(10)),
        province, district, ward, {positive_or_null("price_vnd / 1e9")}, {positive_or_null("size_m2")},
        rooms, {phone_key("seller_phone")}
    FROM ad
    QUALIFY row_number() OVER (PARTITION BY list_id ORDER BY stored_at DESC, record_id DESC) = 1
)"""

# All log lines with timestamps, the records parsed from three-field lines, and the subset with a known status.
LOG_CTES = f"""
log_line AS (
    SELECT log_id, line_no, line, string_split(line, ' - ') AS piece,
        CASE WHEN regexp_full_match(piece[1], '[0-9][0-9]?-[A-Za-z]{{3}}-[0-9]{{2}} [0-9][0-9]?(:[0-9][0-9]?){{2}}')
            THEN try_strptime(piece[1], '%d-%b-%y %H:%M:%S') END AS ts
    FROM log_lines
),
log_record AS (
    SELECT log_id, line_no, ts, piece[2] AS real_estate_type,
        {trimmed("split_part(piece[3], ':', 1)")} AS status,
        CASE WHEN contains(piece[3], ':')
            THEN {trimmed("substr(piece[3], strpos(piece[3], ':') + 1)")} END AS detail,
        CASE WHEN status NOT IN ('Fetch raw', 'Already exist', 'Fail') THEN 'unknown_status' END AS reason
    FROM log_line WHERE len(piece) = 3
),
outcome AS (SELECT * FROM log_record WHERE reason IS NULL)"""
