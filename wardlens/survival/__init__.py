"""Time-to-event analysis: Kaplan-Meier curves, Cox regression and concordance."""
