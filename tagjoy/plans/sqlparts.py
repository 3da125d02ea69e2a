"""DuckDB SQL fragments shared by the check queries of the plans.

They restate, in SQL over the stored tables, the rules the Spark plans
implement: when a creation text is usable, the UTC hour, trigger batches and
smile scores.
"""

# Creation instant of a usable ``created_at``, else null.
CREATED_TS = (
    "CASE WHEN regexp_full_match(created_at, "
    "'[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})') "
    "THEN TRY_CAST(created_at AS TIMESTAMPTZ) END"
)


def hour_of(expr: str) -> str:
    """UTC hour start of an instant, as a naive UTC timestamp."""
    return f"make_timestamp((epoch_us({expr}) // 3600000000) * 3600000000)"


def batch_end_of(expr: str, seconds: int = 3600) -> str:
    """First multiple of ``seconds`` since the epoch strictly after an instant."""
    step = seconds * 1_000_000
    return f"make_timestamp((epoch_us({expr}) // {step} + 1) * {step})"


def utc_of(expr: str) -> str:
    """An instant as a naive UTC timestamp."""
    return f"make_timestamp(epoch_us({expr}))"


def date_of(expr: str) -> str:
    """UTC date of an instant."""
    return f"CAST(make_timestamp((epoch_us({expr}) // 86400000000) * 86400000000) AS DATE)"


TEXT_SMILES = "(len(string_split(text, ':)')) - 1)"

EMOJI_SMILES = (
    "len(regexp_extract_all(text, "
    "'[\\x{1F600}\\x{1F605}\\x{1F606}\\x{1F607}\\x{1F60E}\\x{1F642}\\x{1F6C1}]'))"
)
