"""Generation plausibility checks, fuel mix, carbon emissions and wind performance."""
