"""Jobs for long-format sensor measurements."""
