"""Models trained with Spark ML on trip data: duration, tipping, volume, fares, demand areas."""
