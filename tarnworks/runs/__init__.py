"""Flow run event processing: downstream triggers, run status and notifications."""
