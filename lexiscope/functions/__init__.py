"""Column functions: Column in, Column out, built only from Spark's own expressions."""

from lexiscope.functions.text import (
    glottocode_of_path,
    is_iso_code,
    is_resolved_label,
    join_lines,
    quoted_list,
    split_list,
    strip_ws,
    uri_tail,
)
from lexiscope.functions.numbers import (
    is_decimal_text,
    number_or_zero,
    parse_decimal,
    percent_half_even,
    qid_number,
    ratio_half_up,
    truncate_to_long,
)
