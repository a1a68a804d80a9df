"""Jobs that chain operators and write their outputs: prepare, train, evaluate, target, explore."""
