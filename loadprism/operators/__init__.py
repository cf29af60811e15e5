"""Reports and analyses: functions that take a run and return a DataFrame."""
