"""Models trained on pin text: category prediction, tag suggestion and theme clustering."""
