"""panelkit: firm-year financial panels, entity linking, audits and earnings-direction models on Spark."""

__version__ = "0.1.0"
