"""Market reports and coverage reports on observed versus estimated sales."""
