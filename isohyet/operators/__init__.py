"""Generic DataFrame operators with no weather-specific logic: columns and keys are passed as parameters.

Only null is treated as missing. Apply ``columns.nan_to_null`` first to DataFrames that may
contain NaN.
"""
