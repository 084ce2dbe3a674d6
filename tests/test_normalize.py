"""How the normaliser finds the stored column for each declared column."""

from __future__ import annotations

from farebox.operators.normalize import find_source


def test_normaliser_column_matching_order():
    # The target's own name wins over aliases, and an exact spelling over another case.
    assert find_source(["Airport_fee", "airport_fee"], "airport_fee") == "airport_fee"
    assert find_source(["Airport_fee"], "airport_fee") == "Airport_fee"
    assert find_source(["extra", "surcharge"], "surcharge", ("extra",)) == "surcharge"
    assert find_source(["extra"], "surcharge", ("extra",)) == "extra"
    assert find_source(["RATECODEID"], "rate_code", ("RatecodeID", "Rate_Code")) == "RATECODEID"
    assert find_source(["fare"], "tip_amount", ("Tip_Amt",)) is None
