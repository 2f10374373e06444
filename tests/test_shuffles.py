"""How often the readings are shuffled, told by the physical plans."""

import contextlib
import io
from datetime import datetime as T

from meterwise.operators.corrections import released_meters
from meterwise.operators.profile import assemble_minutes
from meterwise.operators.quality import duplicate_readings
from meterwise.operators.windows import series_minutes
from tests.builders import full_slot, readings


def shuffles(df) -> int:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain()
    return buffer.getvalue().count("Exchange hashpartitioning")


def test_series_and_minutes_are_built_with_one_shuffle(spark):
    data = readings(spark, full_slot(1, T(2024, 1, 1, 9, 30)))
    assert shuffles(assemble_minutes(series_minutes(data))) == 1
    assert shuffles(released_meters(data)) == 2  # the second one deals series with conflicts by meter


def test_duplicates_and_their_versions_are_counted_with_one_shuffle(spark):
    data = readings(spark, full_slot(1, T(2024, 1, 1, 9, 30)) * 2)
    assert shuffles(duplicate_readings(data)) == 1
