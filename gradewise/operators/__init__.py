"""Report, profile, quality and rendering operators over DataFrames."""
