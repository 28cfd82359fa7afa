"""Optional repairs that go beyond cleaning. None of them changes the default reconciled table."""
