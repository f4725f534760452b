"""Models trained on telemetry: power estimation from load, day-ahead forecasts, load profiles and fault detection."""
