"""Business reports over silver."""
