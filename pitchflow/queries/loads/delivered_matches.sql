-- The match of every complete sheet, from its General (g), Environment (e) and playing-time (o) attributes.
WITH parts AS (
    SELECT file_id, first(a) FILTER (tag = 'General') AS g, first(a) FILTER (tag = 'Environment') AS e,
        first(a) FILTER (tag = 'OtherGameInformation') AS o
    FROM xml_tags WHERE NOT of_event GROUP BY ALL
)
SELECT g['MatchId'] AS match_id, g['CompetitionName'] AS competition_name, g['CompetitionId'] AS competition_id,
    try_cast(g['MatchDay'] AS BIGINT) AS match_day, g['Season'] AS season, g['SeasonId'] AS season_id,
    g['HomeTeamName'] AS home_team, g['HomeTeamId'] AS home_team_id,
    g['GuestTeamName'] AS guest_team, g['GuestTeamId'] AS guest_team_id,
    g['Result'] AS result, g['MatchTitle'] AS match_title,
    try_cast(g['KickoffTime'] AS TIMESTAMPTZ) AS kickoff_time,
    try_cast(g['PlannedKickoffTime'] AS TIMESTAMPTZ) AS planned_kickoff_time,
    g['TypeOfSport'] AS type_of_sport, g['Type'] AS match_type, g['Host'] AS host,
    e['StadiumName'] AS stadium, e['StadiumId'] AS stadium_id, e['Country'] AS country,
    try_cast(e['NumberOfSpectators'] AS BIGINT) AS spectators,
    try_cast(e['StadiumCapacity'] AS BIGINT) AS stadium_capacity,
    try_cast(e['SoldOut'] AS BOOLEAN) AS sold_out, try_cast(e['Temperature'] AS DOUBLE) AS temperature,
    try_cast(e['AirHumidity'] AS DOUBLE) AS air_humidity, try_cast(e['AirPressure'] AS DOUBLE) AS air_pressure,
    e['Precipitation'] AS precipitation, e['Roof'] AS roof, e['Floodlight'] AS floodlight,
    try_cast(e['NeutralVenue'] AS BOOLEAN) AS neutral_venue,
    try_cast(e['PitchX'] AS DOUBLE) AS pitch_x, try_cast(e['PitchY'] AS DOUBLE) AS pitch_y,
    try_cast(o['PlayingTimeFirstHalf'] AS BIGINT) AS playing_time_first_half,
    try_cast(o['PlayingTimeSecondHalf'] AS BIGINT) AS playing_time_second_half,
    try_cast(o['TotalTimeFirstHalf'] AS BIGINT) AS total_time_first_half,
    try_cast(o['TotalTimeSecondHalf'] AS BIGINT) AS total_time_second_half,
    file_id
FROM parts
