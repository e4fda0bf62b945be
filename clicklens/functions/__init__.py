"""Column expressions shared by the operators and jobs."""

from clicklens.functions.dates import (
    GRAINS, bucket_label, bucket_start, date_text_to_epoch, epoch_to_ts, month_first_day,
    midnight_of, month_key, months_before, parse_epoch, trailing_months_cutoff,
    utc_midnight_epoch, week_number,
)
from clicklens.functions.numeric import (
    euclidean_distance, min_squared_distance, nearest_center, round_half_up, squared_distance,
)
from clicklens.functions.text import (
    base_name, csv_name, drop_first_segment, escape_csv_field, extension, first_segment,
    join_values, rebase_key, serie_from_key, split_plain, tsv_line_to_csv,
)

__all__ = [
    "GRAINS", "bucket_label", "bucket_start", "date_text_to_epoch", "epoch_to_ts",
    "month_first_day", "midnight_of", "month_key", "months_before", "parse_epoch", "trailing_months_cutoff",
    "utc_midnight_epoch", "week_number", "euclidean_distance", "min_squared_distance",
    "nearest_center", "round_half_up", "squared_distance", "base_name", "csv_name",
    "drop_first_segment", "escape_csv_field", "extension", "first_segment", "join_values",
    "rebase_key", "serie_from_key", "split_plain", "tsv_line_to_csv",
]
