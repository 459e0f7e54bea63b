"""Generic DataFrame operators with no wage- or permit-specific logic."""
