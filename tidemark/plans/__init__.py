"""Jobs: snapshot builds, intake, history views, quality and store reports, models."""
