"""Fallback San Francisco fire station data for ZIP reports run without a station table."""

# Maps station number to ZIP code.
STATION_ZIPS = {
    1: "94103",
    2: "94133",
    3: "94109",
    4: "94158",
    5: "94115",
    6: "94114",
    7: "94110",
    8: "94107",
    9: "94124",
    10: "94118",
    11: "94131",
    12: "94117",
    13: "94111",
    14: "94121",
    15: "94112",
    16: "94123",
    17: "94124",
    18: "94116",
    19: "94132",
    20: "94131",
    21: "94117",
    22: "94122",
    23: "94122",
    24: "94114",
    25: "94124",
    26: "94131",
    28: "94133",
    29: "94103",
    31: "94118",
    32: "94110",
    33: "94112",
    34: "94121",
    35: "94105",
    36: "94102",
    37: "94107",
    38: "94115",
    39: "94127",
    40: "94116",
    41: "94109",
    42: "94134",
    43: "94112",
    44: "94134",
    48: "94130",
    49: "94124",
    51: "94129",
}
