"""The history view and its stores."""
