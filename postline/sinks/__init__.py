"""Table writers, message sinks and dashboard delivery."""
